"""Load a stored price history and merge new snapshots into it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.kinds import APARTMENTS, PLOTS, ListingKind
from marketlake.operators.snapshots import snapshot_days
from marketlake.plans.cleaning.listings import (
    computed_unit_price,
    filter_plausible_computed_prices,
    deduplicate_daily_listings,
    read_listings,
)
from marketlake.plans.daily.job import price_spec
from marketlake.sources.history_table import HistoryTable
from marketlake.sources.scratch import new_scratch_path
from marketlake.sources.tables import read_table


def merge_into_history(
    stored: DataFrame,
    prices: DataFrame,
    days: Sequence[date],
    kind: ListingKind,
    root: str,
) -> HistoryTable:
    """Merge daily prices into the table at `root`, initializing it from `stored` if needed.

    A restart skips the initial load and any days that are already merged.
    """
    history = HistoryTable(stored.sparkSession, root, price_spec(kind))
    if not history.table.exists:
        history.load(stored)
    history.merge(prices, days)
    return history


def merge_price_snapshot(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Return the stored apartment history after merging one day's plausible prices.

    `day` defaults to the first snapshot date.
    """
    listings = read_listings(spark, data_dir, APARTMENTS)
    stored = read_table(spark, data_dir, APARTMENTS.stored_prices_table)
    prices = filter_plausible_computed_prices(deduplicate_daily_listings(listings))
    days = [day] if day else snapshot_days(listings)[:1]
    return merge_into_history(
        stored, prices, days, APARTMENTS, new_scratch_path(spark, "merge")
    ).read()


def catch_up_plot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored plot history backfilled with all snapshots, as if merged day by day."""
    listings = read_listings(spark, data_dir, PLOTS)
    stored = read_table(spark, data_dir, PLOTS.stored_prices_table)
    prices = (
        deduplicate_daily_listings(listings)
        .filter("price_usd > 0 AND land_square > 0")
        .withColumn("are_price", computed_unit_price(PLOTS))
    )
    days = snapshot_days(listings)
    return merge_into_history(
        stored, prices, days, PLOTS, new_scratch_path(spark, "catch-up")
    ).read()
