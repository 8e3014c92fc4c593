"""Aggregate listings per micro-district and market-wide, and maintain the summary history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import APARTMENTS, PLOTS, ListingKind
from marketlake.operators.history import HistorySpec
from marketlake.operators.snapshots import snapshot_dates_df, snapshot_days
from marketlake.plans.cleaning.corrections import read_corrected
from marketlake.plans.cleaning.publishing import filter_publishable
from marketlake.sources.history_table import HistoryTable
from marketlake.sources.scratch import new_scratch_path
from marketlake.sources.tables import read_table

WHOLE_MARKET = "market"

# Floating-point sums vary with summation order; such differences must not open a new version.
SUM_TOLERANCE = 1e-9


def market_summary(
    cleaned: DataFrame, kind: ListingKind, days: Sequence[date] = ()
) -> DataFrame:
    """Aggregate daily listing count, price and area per micro-district and market-wide.

    `slug` is the micro-district name, or `market` for the overall total. A micro-district named
    `market` only contributes to that total. Both levels are computed in one aggregation. A kind
    without `market_splits` gets a total row for each of `days`, even if no listings remain.
    """
    market_keys = ["snapshot_date", *kind.market_splits]
    listings = cleaned.select(
        *market_keys, "micro_district", kind.unit_price, kind.area
    )
    if days and not kind.market_splits:
        listings = listings.unionByName(
            snapshot_dates_df(listings.sparkSession, days), allowMissingColumns=True
        )
    micro_district = F.nullif("micro_district", F.lit(WHOLE_MARKET))
    return (
        listings.groupingSets(
            [[*market_keys, "micro_district"], market_keys],
            *market_keys,
            "micro_district",
        )
        .agg(
            F.when(F.grouping("micro_district") == 1, WHOLE_MARKET)
            .otherwise(micro_district)
            .alias("slug"),
            F.count(F.coalesce(kind.area, kind.unit_price))
            .cast("double")
            .alias("object_count"),
            F.sum(F.col(kind.unit_price) * F.col(kind.area)).alias("total_price"),
            F.sum(kind.area).cast("double").alias(f"total_{kind.area}"),
        )
        .filter("slug IS NOT NULL")
        .select(
            "snapshot_date", "slug", *kind.market_splits, *summary_spec(kind).fields
        )
    )


def summary_spec(kind: ListingKind) -> HistorySpec:
    """Return the history spec for a listing kind's market summary."""
    return HistorySpec(
        keys=("slug", *kind.market_splits),
        fields=("object_count", "total_price", f"total_{kind.area}"),
        tolerance=SUM_TOLERANCE,
    )


def apartments_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily apartment counts and totals, per micro-district and market-wide."""
    days = snapshot_days(read_table(spark, data_dir, APARTMENTS.listings_table))
    return _build_summary(spark, data_dir, APARTMENTS, days)


def plots_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily plot counts and totals by purpose, per micro-district and market-wide."""
    return _build_summary(spark, data_dir, PLOTS)


def apartments_market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the apartment market summary history, with percent changes."""
    return _write_summary_history(spark, data_dir, APARTMENTS)


def plots_market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the plot market summary history, keyed by location slug and purpose."""
    return _write_summary_history(spark, data_dir, PLOTS)


def _build_summary(
    spark: SparkSession, data_dir: str, kind: ListingKind, days: Sequence[date] = ()
) -> DataFrame:
    corrected = read_corrected(spark, data_dir, kind, carry=["micro_district"])
    return market_summary(filter_publishable(corrected, kind), kind, days)


def _write_summary_history(
    spark: SparkSession, data_dir: str, kind: ListingKind
) -> DataFrame:
    days = snapshot_days(read_table(spark, data_dir, kind.listings_table))
    history = HistoryTable(
        spark, new_scratch_path(spark, kind.summary_table), summary_spec(kind)
    )
    history.merge(_build_summary(spark, data_dir, kind, days), days)
    return history.read()
