"""Operations on tables of daily snapshots, identified by `snapshot_date`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.times import day_array, next_run_day


def snapshot_days(snapshots: DataFrame) -> list[date]:
    """Return the sorted snapshot dates. Only one row per day is collected to the driver."""
    return sorted(
        day for (day,) in snapshots.select("snapshot_date").distinct().collect()
    )


def snapshot_dates_df(spark: SparkSession, days: Sequence[date]) -> DataFrame:
    """Build a date spine with one `snapshot_date` row per day, to fill in days without data."""
    return spark.tvf.explode(day_array(days)).toDF("snapshot_date")


def filter_by_days(snapshots: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter to the given days with a predicate that is pushed down to the scan."""
    return snapshots.filter(F.col("snapshot_date").isin(list(days)))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows with the latest `snapshot_date`."""
    return filter_by_days(snapshots, snapshot_days(snapshots)[-1:])


def with_previous_snapshot(
    snapshots: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    days: Sequence[date],
) -> DataFrame:
    """Pair each key's fields with their values in the previous snapshot.

    `snapshots` must have at most one row per key and day, so no window is longer than `days`.

    Returns:
        One row per key and day on which the key is present or newly removed: the keys,
        `snapshot_date`, the structs `before` and `now` (null for the absent side), and
        `seen_earlier`, which indicates whether any earlier snapshot contained the key.
    """
    window = Window.partitionBy(*keys).orderBy("_day")
    windowed = snapshots.select(
        *keys, F.col("snapshot_date").alias("_day"), F.struct(*fields).alias("_fields")
    ).withColumns(
        {
            "_earlier_day": F.lag("_day").over(window),
            "_earlier_fields": F.lag("_fields").over(window),
            "_later_day": F.lead("_day").over(window),
        }
    )
    day = F.col("_day")
    last_seen_day = F.col("_earlier_day")
    values = F.col("_fields")
    next_day = next_run_day(day, days)
    present = F.struct(
        day.alias("snapshot_date"),
        F.when(
            next_run_day(last_seen_day, days) == day, F.col("_earlier_fields")
        ).alias("before"),
        values.alias("now"),
        last_seen_day.isNotNull().alias("seen_earlier"),
    )
    removed = F.struct(
        F.when(~next_day.eqNullSafe(F.col("_later_day")), next_day).alias(
            "snapshot_date"
        ),
        values.alias("before"),
        F.lit(None).alias("now"),
        F.lit(True).alias("seen_earlier"),
    )
    return windowed.select(*keys, F.inline(F.array(present, removed))).dropna(
        subset="snapshot_date"
    )
