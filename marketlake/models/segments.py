"""Cluster apartments by size, unit price and age to form peer groups beyond district and rooms."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import APARTMENTS
from marketlake.models.regression import PLAUSIBLE_AREAS, PLAUSIBLE_YEARS
from marketlake.plans.cleaning.listings import (
    filter_plausible_quoted_prices,
    latest_listing_per_slug,
    read_listings,
)
from marketlake.sources.scratch import materialize, new_scratch_path
from marketlake.sources.versioned import publish

SEGMENTS = 8


def segment_market(
    apartments: DataFrame, centroids_dir: str, num_segments: int = SEGMENTS
) -> DataFrame:
    """Assign each plausible apartment a `segment` using k-means on standardized features.

    Publishes each segment's listing count and centroid to `centroids_dir`: area in square metres,
    price in USD per square metre, and building year.
    """
    valid_listings = materialize(
        filter_plausible_quoted_prices(latest_listing_per_slug(apartments))
        .filter(
            F.col("square").between(*PLAUSIBLE_AREAS)
            & F.col("year").between(*PLAUSIBLE_YEARS)
        )
        .selectExpr("slug", "square AS area", "m2_price", "year")
    )
    features = valid_listings.withColumns(
        {"log_area": F.ln("area"), "log_price": F.ln("m2_price")}
    )
    if valid_listings.isEmpty():
        segmented = features.withColumn("segment", F.lit(0))
    else:
        stages = [
            VectorAssembler(
                inputCols=["log_area", "log_price", "year"], outputCol="unscaled"
            ),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
            # The block solver fails when there are fewer distinct apartments than segments.
            KMeans(
                k=num_segments,
                predictionCol="segment",
                solver="row",
                maxIter=50,
                tol=0.02,
                seed=1,
            ),
        ]
        segmented = Pipeline(stages=stages).fit(features).transform(features)
    centroids = segmented.groupBy("segment").agg(
        F.count("*").alias("listings"),
        F.exp(F.avg("log_area")).alias("area"),
        F.exp(F.avg("log_price")).alias("m2_price"),
        F.avg("year").alias("year"),
    )
    publish(centroids, centroids_dir)
    return segmented.select(*valid_listings.columns, "segment")


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each apartment to one of eight market segments."""
    return segment_market(
        read_listings(spark, data_dir, APARTMENTS), new_scratch_path(spark, "segments")
    )
