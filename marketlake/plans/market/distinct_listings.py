"""Estimate distinct listing counts from stored daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import APARTMENTS
from marketlake.sources.scratch import new_scratch_path
from marketlake.sources.tables import read_table
from marketlake.sources.versioned import VersionedTable

# A HyperLogLog sketch of 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

# Aggregation levels of the report, ordered by grouping ID.
_GROUPING_LEVELS = ["place_week", "place", "week", "all"]


def store_daily_sketches(listings: DataFrame, table: VersionedTable) -> None:
    """Write one sketch of the slugs per micro-district and day. Other days are preserved."""
    sketches = (
        listings.filter("slug IS NOT NULL AND micro_district IS NOT NULL")
        .groupBy("micro_district", "snapshot_date")
        .agg(F.hll_sketch_agg(F.xxhash64("slug"), SKETCH_BITS).alias("sketch"))
    )
    table.replace_parts(sketches, F.col("snapshot_date"))


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct counts over a cube of micro-district and week."""
    week_start = F.date_sub("snapshot_date", F.weekday("snapshot_date"))
    return (
        sketches.withColumn("week", week_start)
        .cube("micro_district", "week")
        .agg(
            F.get(F.lit(_GROUPING_LEVELS), F.grouping_id().cast("int")).alias("level"),
            F.size(F.collect_set("snapshot_date")).alias("days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_listings"),
        )
        .select("level", "micro_district", "week", "days", "distinct_listings")
    )


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily apartment sketches and use them to estimate distinct counts at every level."""
    table = VersionedTable(spark, new_scratch_path(spark, "sketches"))
    store_daily_sketches(read_table(spark, data_dir, APARTMENTS.listings_table), table)
    return estimate_distinct(table.read())
