"""Estimate the separate effects of location, building type and condition on the unit price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import APARTMENTS
from marketlake.operators.additive import fit_additive
from marketlake.plans.cleaning.listings import (
    filter_plausible_quoted_prices,
    latest_listing_per_slug,
    read_listings,
)

PRICE_FACTORS = ("micro_district", "serie", "condition")


def fitted_prices(
    apartments: DataFrame, factors: Sequence[str] = PRICE_FACTORS
) -> DataFrame:
    """Return the observed and fitted price for each factor combination in the data.

    The log price is modelled as a sum of one effect per factor, so the estimate for a combination
    with few listings also draws on every combination that shares one of its levels.
    """
    group_stats = (
        filter_plausible_quoted_prices(latest_listing_per_slug(apartments))
        .groupBy(*factors)
        .agg(F.count("*").alias("weight"), F.avg(F.ln("m2_price")).alias("mean"))
    )
    return fit_additive(group_stats, factors).select(
        *factors,
        F.col("weight").alias("listings"),
        F.exp("mean").alias("observed_price"),
        F.exp("fitted").alias("fitted_price"),
    )


def location_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price per square metre by micro-district, building type and condition."""
    return fitted_prices(read_listings(spark, data_dir, APARTMENTS))
