"""Detect missing and partial snapshots before they cause false mass delistings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.times import day_array, next_run_day
from marketlake.kinds import ListingKind, union_of_kinds
from marketlake.operators.snapshots import snapshot_days
from marketlake.sources.tables import read_table

# A snapshot is partial if it retains less than this percentage of the previous snapshot's slugs.
MIN_CARRIED_PERCENT = 80


def daily_volume(listings: DataFrame) -> DataFrame:
    """Return volume metrics for each calendar day.

    `has_rows` indicates whether the day has data, `slugs` is its distinct slug count, and `carried`
    counts the slugs also present in the previous snapshot.
    """
    days = snapshot_days(listings)
    date_range = F.sequence(F.array_min(day_array(days)), F.array_max(day_array(days)))
    calendar = listings.sparkSession.tvf.explode(date_range).toDF("snapshot_date")
    previous_seen_date = F.get("seen", F.col("place") - 1)
    is_carried_over = next_run_day(previous_seen_date, days) == F.col("snapshot_date")
    counts = (
        listings.filter("slug IS NOT NULL")
        .groupBy("slug")
        .agg(F.sort_array(F.collect_set("snapshot_date")).alias("seen"))
        .select("seen", F.posexplode("seen").alias("place", "snapshot_date"))
        .groupBy("snapshot_date")
        .agg(F.count("*").alias("slugs"), F.count_if(is_carried_over).alias("carried"))
    )
    return (
        calendar.join(counts, "snapshot_date", "left")
        .fillna(0)
        .withColumn(
            "has_rows", F.array_contains(day_array(days), F.col("snapshot_date"))
        )
    )


def classify_volumes(
    volumes: DataFrame, min_carried_percent: int = MIN_CARRIED_PERCENT
) -> DataFrame:
    """Classify each day from `daily_volume` as `missing`, `partial` or `ok`, per `kind`."""
    preceding_window = (
        Window.partitionBy("kind")
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_count = F.last(
        F.when(F.col("has_rows"), F.col("slugs")), ignorenulls=True
    ).over(preceding_window)
    previous_count = F.col("previous_slugs")
    carried_count = F.col("carried")
    status = (
        F.when(~F.col("has_rows"), "missing")
        .when(carried_count * 100 < previous_count * min_carried_percent, "partial")
        .otherwise("ok")
    )
    return volumes.withColumn("previous_slugs", last_count).select(
        "kind",
        "snapshot_date",
        "slugs",
        "previous_slugs",
        F.when(previous_count.isNotNull(), carried_count).alias("carried"),
        status.alias("status"),
    )


def snapshot_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshot volume and status per calendar day for both listing kinds."""

    def compute_for_kind(kind: ListingKind) -> DataFrame:
        return daily_volume(read_table(spark, data_dir, kind.listings_table))

    return classify_volumes(union_of_kinds(spark, compute_for_kind))
