"""Deduplicate and validate each listing snapshot, and flag anomalous unit prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import all_of
from marketlake.functions.text import has_text
from marketlake.kinds import APARTMENTS, PLOTS, ListingKind
from marketlake.operators.anomalies import flag_anomalies
from marketlake.plans.cleaning.listings import deduplicate_daily_listings, read_listings
from marketlake.sources.scratch import materialize

_LEADING_COLUMNS = ("snapshot_date", "slug", "row_id", "longitude", "latitude")
_FLAG_COLUMNS = ("outside_prior", "above_group", "is_anomaly")


def validation_rules(kind: ListingKind) -> dict[str, Column]:
    """Return the rules a flattened row must pass, in check order, keyed by rejection reason."""
    return {
        "bad_unit_price": F.col(kind.quoted_unit_price) > 0,
        "bad_area": F.col(kind.area) > 0,
        "no_micro_district": F.col("micro_district").isNotNull(),
        **{f"no_{name}": F.col(name).isNotNull() for name in kind.market_splits},
    }


def is_valid(kind: ListingKind) -> Column:
    """Return a predicate for flattened rows that pass all `validation_rules`."""
    return all_of(validation_rules(kind).values())


def normalize(listings: DataFrame, kind: ListingKind) -> DataFrame:
    """Deduplicate by slug and day, drop invalid rows, and cast the quoted unit price to double.

    Deduplication keeps the last row even if it is invalid, so an invalid repost supersedes a valid
    row. Validity and `has_description` are computed first to avoid shuffling the description text.
    """
    checks = {"_valid": is_valid(kind), "has_description": has_text("description")}
    valid = (
        deduplicate_daily_listings(listings.withColumns(checks))
        .filter("_valid")
        .drop("_valid")
    )
    return valid.withColumn(
        kind.unit_price, F.col(kind.quoted_unit_price).cast("double")
    )


def peer_keys(kind: ListingKind) -> list[str]:
    """Return the grouping keys that define a listing's peer group for anomaly detection."""
    return ["snapshot_date", *kind.peer_group]


def flag(
    normalized: DataFrame, kind: ListingKind, carry: Sequence[str] = ()
) -> DataFrame:
    """Add anomaly flags by comparing each listing with its peer group on the same day.

    The input is read twice, to compute the baselines and to compare against them, so it is
    materialized first with only the required columns and those listed in `carry`.
    """
    keys, price_col = peer_keys(kind), kind.unit_price
    materialized = materialize(
        normalized.select(*dict.fromkeys(["slug", *keys, price_col, *carry]))
    )
    return flag_anomalies(
        materialized, price_col, keys, kind.plausible_prices, kind.anomaly_rule
    )


def apartments_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily apartment snapshots with one valid, typed row per listing."""
    return _read_normalized(spark, data_dir, APARTMENTS).select(
        *_LEADING_COLUMNS,
        "sqm_price",
        "price_usd",
        "square",
        "district",
        "micro_district",
        "rooms",
        "description",
    )


def plots_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily plot snapshots with one valid row per listing, including the plot's purpose."""
    return _read_normalized(spark, data_dir, PLOTS).select(
        *_LEADING_COLUMNS,
        "are_price",
        "price_usd",
        "land_square",
        "district",
        "micro_district",
        "document",
        "purpose",
        "land_location",
        "description",
    )


def apartments_flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily apartment prices against fixed bounds and peers by district and room count."""
    flagged = flag(_read_normalized(spark, data_dir, APARTMENTS), APARTMENTS)
    return flagged.select("snapshot_date", "slug", "sqm_price", *_FLAG_COLUMNS)


def plots_flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily plot prices against fixed bounds and peers by district and purpose."""
    flagged = flag(_read_normalized(spark, data_dir, PLOTS), PLOTS)
    return flagged.select("snapshot_date", "slug", "are_price", *_FLAG_COLUMNS)


def _read_normalized(
    spark: SparkSession, data_dir: str, kind: ListingKind
) -> DataFrame:
    return normalize(read_listings(spark, data_dir, kind), kind)
