"""Maintain a register of every listing ever seen, with its last known location and price."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import ListingKind, union_of_kinds
from marketlake.operators.snapshots import filter_by_days, snapshot_days
from marketlake.plans.cleaning.listings import deduplicate_daily_listings, read_listings
from marketlake.sources.scratch import broadcast_if_small, materialize, new_scratch_path
from marketlake.sources.versioned import VersionedTable

# Each value is stored with its as-of date, so snapshots can be loaded in any order.
_AS_OF_DAY_COLUMNS = {
    "micro_district": "micro_district_day",
    "price_usd": "price_usd_day",
}

# The partition with one aggregated row per slug. Every other partition holds one day's entries.
_TOTALS_PART = "totals"


def upsert_register(
    register: VersionedTable, listings: DataFrame, days: list[date]
) -> None:
    """Upsert the snapshots for `days` into one kind's register.

    New days are added to the totals incrementally. Reloaded days are compared with their stored
    entries, and the totals of slugs changed by late rows are recomputed from all daily entries.
    """
    day_parts = [day.isoformat() for day in days]
    loaded_days = register.notes.get("loaded_days", [])
    entries = agg_input = materialize(
        _daily_register_entries(filter_by_days(listings, days))
    )
    if register.exists:
        is_reloaded = F.col("last_seen").isin(
            [day for day in days if day.isoformat() in loaded_days]
        )
        agg_input = entries.filter(~is_reloaded).union(register.read([_TOTALS_PART]))
        if reloaded_days := set(day_parts).intersection(loaded_days):
            combined = entries.filter(is_reloaded).union(register.read(reloaded_days))
            unmatched = combined.groupBy(*combined.columns).count().filter("count = 1")
            changed_slugs = broadcast_if_small(unmatched.select("slug"))
            to_recompute = entries.union(
                register.read(set(loaded_days) - reloaded_days)
            )
            to_recompute = to_recompute.join(changed_slugs, "slug", "left_semi")
            agg_input = agg_input.join(changed_slugs, "slug", "left_anti").union(
                to_recompute
            )
    totals = agg_input.groupBy("slug").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("days_seen").cast("int").alias("days_seen"),
        *[
            F.max_by(value_col, day_col).alias(value_col)
            for value_col, day_col in _AS_OF_DAY_COLUMNS.items()
        ],
        *[F.max(day_col).alias(day_col) for day_col in _AS_OF_DAY_COLUMNS.values()],
        F.lit(_TOTALS_PART).alias("part"),
    )
    by_day = entries.withColumn("part", F.col("last_seen").cast("string")).hint(
        "rebalance", "part"
    )
    metadata = {"loaded_days": sorted({*loaded_days, *day_parts})}
    register.replace_parts(
        totals.union(by_day), F.col("part"), [_TOTALS_PART, *day_parts], metadata
    )


def read_register(register: VersionedTable) -> DataFrame:
    """Read the register without its as-of columns, flagging the slugs in the latest snapshot."""
    latest = [date.fromisoformat(day) for day in register.notes["loaded_days"][-1:]]
    totals = register.read([_TOTALS_PART]).drop(*_AS_OF_DAY_COLUMNS.values())
    return totals.withColumn("is_listed", F.col("last_seen").isin(latest))


def upsert_listing_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each kind's register, upsert the latest snapshot into it, and return both."""
    base_dir = new_scratch_path(spark, "register")

    def build_register(kind: ListingKind) -> DataFrame:
        listings = read_listings(spark, data_dir, kind)
        register = VersionedTable(spark, f"{base_dir}/{kind.name}")
        days = snapshot_days(listings)
        upsert_register(register, listings, days[:-1])
        upsert_register(register, listings, days[-1:])
        return read_register(register)

    return union_of_kinds(spark, build_register)


def _daily_register_entries(listings: DataFrame) -> DataFrame:
    """Build one register entry per slug and day, using only that day's snapshot."""
    day = F.col("snapshot_date")
    return deduplicate_daily_listings(listings).select(
        "slug",
        day.alias("first_seen"),
        day.alias("last_seen"),
        F.lit(1).alias("days_seen"),
        *_AS_OF_DAY_COLUMNS,
        *[
            F.when(F.col(value_col).isNotNull(), day).alias(day_col)
            for value_col, day_col in _AS_OF_DAY_COLUMNS.items()
        ],
    )
