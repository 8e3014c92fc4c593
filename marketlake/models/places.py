"""Impute missing micro-districts from listing coordinates.

The model is a multi-resolution grid. Each cell has one *landmark*: its most common micro-district,
located at the centroid of that micro-district's listings in the cell. A point is assigned the
nearest landmark in its own or adjacent cells, at the finest resolution that has one. Model size
therefore grows with the area covered, and lookup cost is independent of listing density.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.geo import (
    haversine_distance_m,
    grid_cell,
    has_coordinates,
    explode_neighbour_offsets,
)
from marketlake.kinds import APARTMENTS
from marketlake.models.regression import role
from marketlake.plans.cleaning.listings import latest_listing_per_slug, read_listings
from marketlake.sources.reports import write_report
from marketlake.sources.scratch import broadcast_if_small, materialize, new_scratch_path

# Cell sizes in millionths of a degree, from about 25 metres to one that spans the whole Earth.
CELL_SIZES = [250, 2_000, 16_000, 128_000, 360_000_000]

_COORDINATE_COLUMNS = ["longitude", "latitude"]
_CELL_KEYS = ["cell_size", "cell_x", "cell_y"]


def learn_landmarks(labelled_points: DataFrame) -> DataFrame:
    """For each cell near a labelled point, collect `landmarks` from it and its eight neighbours."""
    # Average whole microdegrees so that the result does not depend on row order.
    centroid = [
        (F.avg(F.round(F.col(axis) * 1e6)) / 1e6).alias(axis)
        for axis in _COORDINATE_COLUMNS
    ]
    return (
        _explode_grid_cells(labelled_points)
        .groupBy(*_CELL_KEYS, "micro_district")
        .agg(F.count("*").alias("listings"), *centroid)
        .groupBy(*_CELL_KEYS)
        .agg(
            F.max(F.struct("listings", "micro_district", *_COORDINATE_COLUMNS)).alias(
                "landmark"
            )
        )
        .select("*", explode_neighbour_offsets())
        .groupBy(
            "cell_size",
            F.expr("cell_x + dx AS cell_x"),
            F.expr("cell_y + dy AS cell_y"),
        )
        .agg(F.collect_list("landmark").alias("landmarks"))
    )


def predict_micro_districts(points: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Add `predicted_micro_district` to distinct rows; it is null only if `landmarks` is empty."""
    coordinates = (*_COORDINATE_COLUMNS, "landmark.longitude", "landmark.latitude")
    candidate = F.struct(
        "cell_size",
        haversine_distance_m(*map(F.col, coordinates)),
        "landmark.micro_district",
    )
    best_match = F.min(F.when(F.isnotnull("landmark"), candidate))
    return (
        _explode_grid_cells(points)
        .join(broadcast_if_small(landmarks), _CELL_KEYS, "left")
        .withColumn("landmark", F.explode_outer("landmarks"))
        .groupBy(*points.columns)
        .agg(best_match["micro_district"].alias("predicted_micro_district"))
    )


def impute_micro_districts(listings: DataFrame, output_dir: str) -> DataFrame:
    """Predict missing and held-out micro-districts, and report the held-out accuracy."""
    points = materialize(
        latest_listing_per_slug(listings)
        .filter(has_coordinates())
        .select(
            "slug",
            role(F.isnotnull("micro_district")).alias("role"),
            "micro_district",
            *_COORDINATE_COLUMNS,
        )
    )
    landmarks = learn_landmarks(points.filter("role = 'training'"))
    predictions = materialize(
        predict_micro_districts(points.filter("role != 'training'"), landmarks).drop(
            *_COORDINATE_COLUMNS
        )
    )
    is_correct = F.expr("int(micro_district <=> predicted_micro_district)")
    (accuracy,) = (
        predictions.filter("role = 'held_out'").agg(F.avg(is_correct)).collect()[0]
    )
    write_report(listings.sparkSession, output_dir, {"accuracy": accuracy})
    return predictions


def fill_micro_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the micro-district for apartments where it is missing or held out."""
    return impute_micro_districts(
        read_listings(spark, data_dir, APARTMENTS), new_scratch_path(spark, "places")
    )


def _explode_grid_cells(points: DataFrame) -> DataFrame:
    cell_size = F.col("cell_size")
    return (
        points.withColumn("cell_size", F.explode(F.lit(CELL_SIZES)))
        .withColumn("cell_x", grid_cell(F.col("longitude"), cell_size))
        .withColumn("cell_y", grid_cell(F.col("latitude"), cell_size))
    )
