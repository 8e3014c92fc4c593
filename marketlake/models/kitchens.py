"""Impute missing kitchen areas with a model trained on the listings that include them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import APARTMENTS
from marketlake.models.regression import (
    BUILDING_YEAR,
    PLAUSIBLE_AREAS,
    LogLinearModel,
    mean_absolute_errors,
    role,
)
from marketlake.plans.cleaning.listings import latest_listing_per_slug, read_listings
from marketlake.plans.cleaning.publishing import estimate_kitchen_area
from marketlake.sources.reports import write_report
from marketlake.sources.scratch import materialize, new_scratch_path

KITCHEN_MODEL = LogLinearModel(
    categories=("rooms", "serie", "floors"),
    numbers=("ln(area / 60) * 3", BUILDING_YEAR),
    bounds=(1, 100),
    shrinkage=5,
)


def impute_kitchens(apartments: DataFrame, output_dir: str) -> DataFrame:
    """Predict missing and held-out kitchen areas, capped at the apartment's total area.

    Writes a report to a new directory with held-out errors for the model and a rule-based baseline.
    """
    dataset = materialize(
        latest_listing_per_slug(apartments)
        .filter(F.col("square").between(*PLAUSIBLE_AREAS))
        .select(
            "slug",
            role(is_known=F.col("kitchen") > 0).alias("role"),
            F.col("square").alias("area"),
            "kitchen",
            "year",
            *KITCHEN_MODEL.categories,
        )
    )
    model = KITCHEN_MODEL.fit(dataset.filter("role = 'training'"), "kitchen")
    predictions = model.transform(dataset.filter("role != 'training'")).select(
        "slug",
        "role",
        "area",
        "kitchen",
        F.least("prediction", "area").alias("predicted_kitchen"),
    )
    errors = mean_absolute_errors(
        predictions.filter("role = 'held_out'"),
        F.col("kitchen"),
        model_error=F.col("predicted_kitchen"),
        rule_error=estimate_kitchen_area(F.col("area").cast("int")),
    )
    write_report(apartments.sparkSession, output_dir, errors)
    return predictions


def learned_kitchen_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the kitchen area for apartments where it is missing or held out."""
    apartments = read_listings(spark, data_dir, APARTMENTS)
    return impute_kitchens(apartments, new_scratch_path(spark, "kitchens"))
