"""Final cleaning step: filter out implausible prices and impute missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import APARTMENTS, PLOTS, ListingKind
from marketlake.plans.cleaning.corrections import (
    AUDIT_COLUMNS,
    apply_corrections,
    read_corrected,
)
from marketlake.plans.cleaning.listings import is_plausible_price

DEFAULT_CEILING_HEIGHT_M = 3.0

_IMPUTED_COLUMNS = ("kitchen_square", "ceiling_height", "toilet")


def is_publishable(kind: ListingKind) -> Column:
    """Return a predicate for corrected rows with a plausible unit price.

    Farmland always passes because its prices vary too much for a range check.
    """
    is_plausible = is_plausible_price(F.col(kind.unit_price), kind)
    return (
        (F.col("purpose") == "sown") | is_plausible
        if kind.name == PLOTS.name
        else is_plausible
    )


def estimate_kitchen_area(area_sqm: Column) -> Column:
    """Estimate the kitchen area from the apartment area, both in whole square meters."""
    proportional_area = F.floor((area_sqm.cast("long") * 15 + 50) / 100)
    return (
        F.when(area_sqm > 120, 15)
        .when(area_sqm < 70, 6)
        .otherwise(proportional_area)
        .cast("int")
    )


def estimate_bathroom_count(area_sqm: Column) -> Column:
    """Estimate the number of bathrooms from the apartment area in whole square meters."""
    return F.when(area_sqm > 140, 3).when(area_sqm > 75, 2).otherwise(1)


def impute(apartments: DataFrame) -> DataFrame:
    """Impute missing kitchen area, ceiling height and bathroom count after `filter_publishable`.

    Kitchen area is published as an integer and ceiling height as a double. A source value of the
    other type does not count as missing, so it becomes null instead of being imputed.
    """

    def choice_or_default(choice_col: str, branch: str, default: Column) -> Column:
        return F.nvl2(choice_col, F.col(choice_col)[branch], default)

    area = F.col("square")
    return apartments.withColumns(
        {
            "kitchen_square": choice_or_default(
                "kitchen_square", "int", estimate_kitchen_area(area)
            ),
            "ceiling_height": choice_or_default(
                "ceiling_height", "double", F.lit(DEFAULT_CEILING_HEIGHT_M)
            ),
            "toilet": F.coalesce("toilet", estimate_bathroom_count(area)),
        }
    )


def filter_publishable(corrected: DataFrame, kind: ListingKind) -> DataFrame:
    """Keep the publishable corrected rows and truncate apartment areas to whole square meters."""
    publishable = corrected.filter(is_publishable(kind))
    if kind.name == APARTMENTS.name:
        return publishable.withColumn("square", F.col("square").try_cast("int"))
    return publishable


def clean(
    listings: DataFrame,
    corrections: DataFrame | Column,
    kind: ListingKind,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply corrections to flattened listings and keep one publishable row per slug and day."""
    return filter_publishable(
        apply_corrections(listings, corrections, kind, carry), kind
    )


def apartments_impute_and_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's plausibly priced apartments with kitchen, ceiling and bathrooms imputed."""
    corrected = read_corrected(
        spark, data_dir, APARTMENTS, ["micro_district", *_IMPUTED_COLUMNS]
    )
    return impute(filter_publishable(corrected, APARTMENTS)).select(
        "snapshot_date",
        "slug",
        "micro_district",
        "sqm_price",
        "square",
        *_IMPUTED_COLUMNS,
    )


def plots_correct_and_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's farmland and plausibly priced building land after LLM corrections."""
    return filter_publishable(
        read_corrected(spark, data_dir, PLOTS, ["micro_district"]), PLOTS
    ).select(
        "snapshot_date",
        "slug",
        "micro_district",
        "purpose",
        "land_square",
        "price_usd",
        "are_price",
        *AUDIT_COLUMNS,
    )
