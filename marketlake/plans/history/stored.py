"""Read and query the price histories stored by previous runs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import percent_change
from marketlake.functions.times import is_effective_at
from marketlake.kinds import APARTMENTS, ListingKind, union_of_kinds
from marketlake.sources.tables import read_table

COMPARED_INSTANTS = (
    datetime(2025, 1, 15, tzinfo=UTC),
    datetime(2025, 2, 15, tzinfo=UTC),
)


def read_stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price versions of both kinds, with `kind`, `unit_price` and `unit_price_change`."""

    def read_versions(kind: ListingKind) -> DataFrame:
        return read_table(spark, data_dir, kind.stored_prices_table).withColumnsRenamed(
            {
                kind.unit_price: "unit_price",
                f"{kind.unit_price}_change": "unit_price_change",
            }
        )

    return union_of_kinds(spark, read_versions)


def compare_instants(
    versions: DataFrame, before: datetime, after: datetime
) -> DataFrame:
    """Compare `unit_price` as of two timestamps, for each kind and slug listed at either.

    If corrupt versions overlap, use the latest `effective_from`, breaking ties by highest price.
    """
    active_before = is_effective_at(F.lit(before))
    active_after = is_effective_at(F.lit(after))

    def get_latest_price(is_active: Column) -> Column:
        return F.max(F.when(is_active, F.struct("effective_from", "unit_price")))[
            "unit_price"
        ]

    return (
        versions.filter(active_before | active_after)
        .groupBy("kind", "slug")
        .agg(
            get_latest_price(active_before).alias("price_before"),
            get_latest_price(active_after).alias("price_after"),
        )
        .filter("price_before IS NOT NULL OR price_after IS NOT NULL")
        .withColumn(
            "change_pct", percent_change(F.col("price_before"), F.col("price_after"))
        )
    )


def look_up_prices(
    asking: DataFrame, predicted: DataFrame, slug: str | None
) -> DataFrame:
    """Return one apartment's asking and predicted prices, pushing the filter down to the scans."""

    def filter_by_slug(versions: DataFrame, source: str) -> DataFrame:
        return versions.filter(F.col("slug") == F.lit(slug)).select(
            F.lit(source).alias("source"),
            "slug",
            "sqm_price",
            "effective_from",
            "effective_to",
            "is_current",
        )

    return filter_by_slug(asking, "asking").union(
        filter_by_slug(predicted, "predicted")
    )


def prices_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    instants: tuple[datetime, datetime] = COMPARED_INSTANTS,
) -> DataFrame:
    """Compare each listing's price as of two past timestamps, across both stored histories."""
    return compare_instants(read_stored_prices(spark, data_dir), *instants)


def listing_lookup(
    spark: SparkSession, data_dir: str, *, slug: str | None = None
) -> DataFrame:
    """Return all stored prices and predictions for a slug.

    Defaults to the slug with the most predictions.
    """
    predicted = read_table(spark, data_dir, "predicted_prices")
    if slug is None:
        counts = predicted.filter("slug IS NOT NULL").groupBy("slug").count()
        most_frequent = counts.orderBy(F.desc("count"), "slug").first()
        slug = most_frequent["slug"] if most_frequent else None
    return look_up_prices(
        read_table(spark, data_dir, APARTMENTS.stored_prices_table), predicted, slug
    )
