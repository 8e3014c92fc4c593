"""Detect listing changes between consecutive snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import percent_change_or_zero
from marketlake.kinds import APARTMENTS, ListingKind
from marketlake.operators.history import HistorySpec, apply_runs
from marketlake.operators.snapshots import (
    with_previous_snapshot,
    filter_by_days,
    snapshot_days,
)
from marketlake.plans.cleaning.listings import deduplicate_for_timelines, read_listings

ATTRIBUTE_SPEC = HistorySpec(
    keys=("slug",), fields=("micro_district", "condition", "square"), tombstones=False
)


def change_feed(listings: DataFrame, kind: ListingKind) -> DataFrame:
    """Return the `new`, `returned`, `delisted` and `edited` slugs for each day after the first."""
    days = snapshot_days(listings)
    pairs = with_previous_snapshot(
        deduplicate_for_timelines(listings), ["slug"], ["price_usd", kind.area], days
    )
    previous, current = F.col("before"), F.col("now")
    change_type = (
        F.when(current.isNull(), "delisted")
        .when(previous.isNotNull(), "edited")
        .when(F.col("seen_earlier"), "returned")
        .otherwise("new")
    )
    changed = filter_by_days(pairs, days[1:]).filter(~previous.eqNullSafe(current))
    return changed.select(
        "snapshot_date",
        "slug",
        change_type.alias("change"),
        previous["price_usd"].alias("old_price"),
        current["price_usd"].alias("new_price"),
        previous[kind.area].alias("old_area"),
        current[kind.area].alias("new_area"),
        percent_change_or_zero(previous["price_usd"], current["price_usd"]).alias(
            "price_change"
        ),
    )


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily feed of new, delisted and relisted apartments, and price or area changes."""
    return change_feed(read_listings(spark, data_dir, APARTMENTS), APARTMENTS)


def listing_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each apartment's micro-district, condition and area history, without tombstones."""
    listings = read_listings(spark, data_dir, APARTMENTS)
    return apply_runs(
        deduplicate_for_timelines(listings), snapshot_days(listings), ATTRIBUTE_SPEC
    )
