"""Repair a price history to account for late-arriving snapshot rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.times import run_time, utc_date
from marketlake.kinds import APARTMENTS
from marketlake.operators.history import HistorySpec, apply_runs
from marketlake.operators.snapshots import snapshot_days
from marketlake.plans.cleaning.listings import deduplicate_for_timelines, read_listings
from marketlake.sources.scratch import broadcast_if_small, materialize, new_scratch_path
from marketlake.sources.versioned import VersionedTable

_QUOTED_PRICE_SPEC = HistorySpec(keys=("slug",), fields=("m2_price",), tombstones=False)


def is_late() -> Column:
    """Return whether a row landed at least one hour after its snapshot's run time."""
    return F.col("landed_at") >= run_time("snapshot_date") + F.expr("INTERVAL 1 HOUR")


def quoted_price_history(listings: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build each slug's `m2_price` history as `[valid_from, valid_to)` intervals of run dates."""
    priced = deduplicate_for_timelines(listings).filter("m2_price > 0")
    return apply_runs(priced, days, _QUOTED_PRICE_SPEC).select(
        "slug",
        utc_date("effective_from").alias("valid_from"),
        utc_date("effective_to").alias("valid_to"),
        "m2_price",
    )


def find_repairs(
    history: DataFrame, listings: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the versions to `delete` and `insert` so that the history reflects the late rows.

    Only the slugs that have a late row are rebuilt.
    """
    affected = broadcast_if_small(listings.filter(is_late()).select("slug").distinct())
    existing = history.join(affected, "slug", "left_semi")
    prices = listings.select("slug", "snapshot_date", "row_id", "m2_price")
    rebuilt = quoted_price_history(
        materialize(prices.join(affected, "slug", "left_semi")), days
    )
    return (
        existing.withColumn("balance", F.lit(-1))
        .unionByName(rebuilt.withColumn("balance", F.lit(1)))
        .groupBy(*history.columns)
        .agg(F.sum("balance").alias("balance"))
        .filter("balance != 0")
        .select(
            F.expr("if(balance > 0, 'insert', 'delete') AS action"), *history.columns
        )
    )


def apply_repairs(table: VersionedTable, repairs: DataFrame) -> None:
    """Apply the repairs and commit the updated history. This operation is idempotent."""
    unchanged = table.read().join(repairs, ["slug", "valid_from"], "left_anti")
    table.replace(
        unchanged.unionByName(repairs.filter("action = 'insert'").drop("action"))
    )


def repair_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history from on-time rows, repair it with the late rows, and return the repairs."""
    listings = read_listings(spark, data_dir, APARTMENTS)
    days = snapshot_days(listings)
    table = VersionedTable(spark, new_scratch_path(spark, "late-rows"))
    table.replace(quoted_price_history(listings.filter(~is_late()), days))
    repairs = materialize(find_repairs(table.read(), listings, days))
    apply_repairs(table, repairs)
    return repairs
