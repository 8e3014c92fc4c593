"""Dimension tables of active listings, fully refreshed on every run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.times import run_time
from marketlake.kinds import APARTMENTS, PLOTS, ListingKind
from marketlake.operators.snapshots import filter_by_days, snapshot_days
from marketlake.plans.cleaning.corrections import AUDIT_COLUMNS, read_corrections
from marketlake.plans.cleaning.listings import read_listings
from marketlake.plans.cleaning.publishing import clean, impute
from marketlake.sources.scratch import new_scratch_path
from marketlake.sources.versioned import publish

_DIMENSION_ATTRIBUTES = {
    APARTMENTS.name: (
        "longitude",
        "latitude",
        "square",
        "kitchen_square",
        "floor",
        "floors",
        "district",
        "micro_district",
        "updated_at",
        "year",
        "toilet",
        "serie",
        "rooms",
        "condition",
        "ceiling_height",
    ),
    PLOTS.name: (
        "longitude",
        "latitude",
        "price_usd",
        "land_square",
        "district",
        "micro_district",
        "document",
        "land_location",
        "updated_at",
        "purpose",
    ),
}


def dimension_attributes(kind: ListingKind) -> list[str]:
    """Return the listing columns that cleaning must pass through to the dimension."""
    return [name for name in _DIMENSION_ATTRIBUTES[kind.name] if name != "updated_at"]


def dimension(cleaned: DataFrame, kind: ListingKind) -> DataFrame:
    """Build dimension rows from one day's cleaned listings, with its run time as `updated_at`."""
    imputed = impute(cleaned) if kind.name == APARTMENTS.name else cleaned
    timestamped = imputed.withColumn("updated_at", run_time("snapshot_date"))
    return timestamped.select("slug", *_DIMENSION_ATTRIBUTES[kind.name], *AUDIT_COLUMNS)


def read_active_listings(
    spark: SparkSession,
    data_dir: str,
    kind: ListingKind,
    carry: Sequence[str] = (),
    day: date | None = None,
) -> DataFrame:
    """Read and clean one snapshot, by default the latest. Passing `day` skips the date lookup."""
    listings = read_listings(spark, data_dir, kind)
    target_days = [day] if day else snapshot_days(listings)[-1:]
    corrections = filter_by_days(read_corrections(spark, data_dir, kind), target_days)
    return clean(filter_by_days(listings, target_days), corrections, kind, carry)


def apartments_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dimension table of active apartment listings."""
    return _publish_dimension(spark, data_dir, APARTMENTS)


def plots_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dimension table of active land plot listings."""
    return _publish_dimension(spark, data_dir, PLOTS)


def _publish_dimension(
    spark: SparkSession, data_dir: str, kind: ListingKind
) -> DataFrame:
    dimension_df = dimension(
        read_active_listings(spark, data_dir, kind, dimension_attributes(kind)), kind
    )
    return publish(dimension_df, new_scratch_path(spark, kind.dimension_table))
