"""Find the nearest comparable apartments for valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.geo import has_coordinates
from marketlake.kinds import APARTMENTS
from marketlake.operators.neighbours import nearest_neighbours
from marketlake.operators.snapshots import latest_snapshot
from marketlake.plans.cleaning.listings import (
    filter_plausible_quoted_prices,
    deduplicate_daily_listings,
    read_listings,
)


def find_comparables(
    snapshot: DataFrame, k: int = 5, radius_m: float = 1_000
) -> DataFrame:
    """Find each plausibly priced apartment's `k` nearest neighbours with the same room count."""
    candidates = (
        filter_plausible_quoted_prices(deduplicate_daily_listings(snapshot))
        .filter(has_coordinates())
        .filter("rooms IS NOT NULL")
        .select("slug", "rooms", "longitude", "latitude", "m2_price")
    )
    return nearest_neighbours(candidates, ["rooms"], "slug", k, radius_m).selectExpr(
        "slug",
        "rank",
        "neighbour.slug AS comparable_slug",
        "distance_m",
        "neighbour.m2_price AS comparable_m2_price",
    )


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest comparables within one kilometre of each active apartment."""
    return find_comparables(latest_snapshot(read_listings(spark, data_dir, APARTMENTS)))
