"""Reconstruct daily listing inventory and price statistics from a version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.kinds import APARTMENTS
from marketlake.operators.spans import (
    daily_statistics,
    version_start_day_range,
    resolve_price_spans,
)
from marketlake.sources.tables import read_table


def stock_by_day(versions: DataFrame, price_col: str) -> DataFrame:
    """Compute listing and tombstone counts and the mean and exact median price as of noon each day.

    If corrupt versions overlap, the latest start takes precedence, then the highest price.
    """
    days = version_start_day_range(versions)
    calendar = versions.sparkSession.range(days.start, days.stop, 1, 1).selectExpr(
        "int(id) AS day"
    )
    daily_stats = daily_statistics(resolve_price_spans(versions, price_col, days))
    return calendar.join(daily_stats, "day", "left").selectExpr(
        "date_from_unix_date(day) AS day",
        "coalesce(priced, 0) AS listings",
        "coalesce(unpriced, 0) AS tombstones",
        "mean AS mean_price",
        "median AS median_price",
    )


def daily_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily apartment inventory from the stored price history."""
    versions = read_table(spark, data_dir, APARTMENTS.stored_prices_table)
    return stock_by_day(versions, APARTMENTS.unit_price)
