"""Compact a price history into the fewest equivalent versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.times import OPEN_END_MICROS, end_micros, start_micros
from marketlake.kinds import APARTMENTS
from marketlake.operators.groups import GroupProfile
from marketlake.sources.scratch import new_scratch_path
from marketlake.sources.tables import read_table
from marketlake.sources.versioned import VersionedTable


def merge_contiguous_versions(versions: DataFrame, price_col: str) -> DataFrame:
    """Drop tombstones and empty intervals, and merge overlapping or adjacent same-price versions.

    Each slug keeps the same set of prices at every point in time. `merged_rows` counts the input
    rows in each merged interval.
    """
    priced = versions.filter(
        F.col(price_col).isNotNull() & (end_micros() > start_micros())
    )
    profile = GroupProfile.probe(priced, ["slug", price_col])
    intervals = (
        profile.gather(priced)
        .groupBy(*profile.keys, start_micros().alias("start"))
        .agg(F.max(end_micros()).alias("end"), F.count("*").alias("rows"))
    )
    with_prior_max_end = profile.max_before(intervals, "start", reach=F.col("end"))
    start_after_gap = F.expr("if(start <= reach, NULL, start)")
    merged_start = F.timestamp_micros(F.coalesce(start_after_gap, "earlier_stretch"))
    return (
        profile.max_before(with_prior_max_end, "start", earlier_stretch=start_after_gap)
        .groupBy(*profile.keys, merged_start.alias("effective_from"))
        .agg(
            F.timestamp_micros(F.nullif(F.max("end"), F.lit(OPEN_END_MICROS))).alias(
                "effective_to"
            ),
            (F.max("end") == OPEN_END_MICROS).alias("is_current"),
            F.sum("rows").alias("merged_rows"),
        )
    )


def compact(table: VersionedTable, price_col: str) -> None:
    """Commit the compacted history as a new table version. The previous one stays readable."""
    table.replace(merge_contiguous_versions(table.read(), price_col))


def compact_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored apartment history into a table, compact it, and return the new version."""
    table = VersionedTable(spark, new_scratch_path(spark, "compaction"))
    table.replace(read_table(spark, data_dir, APARTMENTS.stored_prices_table))
    compact(table, APARTMENTS.unit_price)
    return table.read()
