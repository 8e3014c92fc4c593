"""Cluster listings that advertise the same home under different slugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import APARTMENTS
from marketlake.operators.components import connected_components
from marketlake.plans.cleaning.listings import read_listings
from marketlake.sources.scratch import broadcast_if_small, materialize

# Shorter descriptions may be boilerplate shared by many sellers.
MIN_MATCH_TEXT_LENGTH = 100


def cluster_homes(apartments: DataFrame) -> DataFrame:
    """Assign each slug a `home_id` (the minimum slug in its cluster) and the cluster size.

    Slugs are connected when they share a match key: floor and area, plus either the coordinates
    or the SHA-256 of a sufficiently long description. Each slug is linked only to the minimum slug
    for that key, so a key shared by n slugs produces O(n) edges rather than O(n^2).
    """
    match_keys = materialize(_match_keys(apartments))
    non_null_keys = match_keys.filter("trait IS NOT NULL")
    min_slug_per_key = broadcast_if_small(
        non_null_keys.groupBy("trait")
        .agg(F.min("slug").alias("a"), F.count("*").alias("slugs"))
        .filter("slugs > 1")
    )
    edges = (
        non_null_keys.join(min_slug_per_key, "trait")
        .filter("slug != a")
        .selectExpr("a", "slug AS b")
    )
    components = connected_components(edges).withColumnRenamed("node", "slug")
    return (
        match_keys.select("slug")
        .distinct()
        .join(components, "slug", "left")
        .selectExpr(
            "slug",
            "coalesce(smallest, slug) AS home_id",
            "coalesce(size, 1) AS home_size",
        )
    )


def same_home_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster apartment slugs by home across all snapshots."""
    return cluster_homes(read_listings(spark, data_dir, APARTMENTS))


def _match_keys(apartments: DataFrame) -> DataFrame:
    """Return distinct match keys per slug. Rows without one get a null key to retain the slug."""
    match_attributes = (
        apartments.filter("slug IS NOT NULL")
        .selectExpr(
            "slug",
            "floor",
            "square",
            "if(abs(longitude) + abs(latitude) > 0, struct(longitude, latitude), NULL) AS pin",
            f"""if(length(description) >= {MIN_MATCH_TEXT_LENGTH}, unhex(sha2(description, 256)), NULL)
                AS digest""",
        )
        .distinct()
    )
    has_floor_and_area = F.expr("floor IS NOT NULL AND square IS NOT NULL")
    location_key = F.struct("floor", "square", "pin", F.lit(None).alias("digest"))
    text_key = F.struct("floor", "square", F.lit(None).alias("pin"), "digest")
    candidate_keys = F.array(
        F.when(has_floor_and_area & F.isnotnull("pin"), location_key),
        F.when(has_floor_and_area & F.isnotnull("digest"), text_key),
    )
    match_key = F.explode_outer(F.array_compact(candidate_keys)).alias("trait")
    return match_attributes.select("slug", match_key).distinct()
