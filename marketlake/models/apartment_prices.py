"""Apartment unit price model and its prediction history."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import APARTMENTS
from marketlake.models.regression import (
    BUILDING_YEAR,
    LogLinearModel,
    is_held_out,
    mean_absolute_errors,
    scaled_feature_sql,
)
from marketlake.operators.history import HistorySpec
from marketlake.operators.snapshots import filter_by_days, snapshot_days
from marketlake.plans.cleaning.listings import (
    filter_plausible_computed_prices,
    filter_plausible_quoted_prices,
    deduplicate_daily_listings,
    latest_listing_per_slug,
    deduplicate_for_timelines,
    read_listings,
)
from marketlake.sources.folders import Folder
from marketlake.sources.history_table import HistoryTable
from marketlake.sources.reports import write_report
from marketlake.sources.scratch import materialize, new_scratch_path

CATEGORIES = ("serie", "district", "micro_district", "condition", "toilet")
FEATURES = (*CATEGORIES, "year", "ceiling")

PRICE_MODEL = LogLinearModel(
    categories=CATEGORIES,
    numbers=(BUILDING_YEAR, scaled_feature_sql("ceiling", (2, 6), usual=2.8, step=0.3)),
    bounds=APARTMENTS.credible_prices,
    shrinkage=1,
)

# Only feature changes create a new version. The price is derived from them and stored alongside.
PREDICTION_SPEC = HistorySpec(keys=("slug",), fields=FEATURES, tombstones=False)

_ACTIVE_MODEL_NAME = "in-use"


def train_and_test(apartments: DataFrame, output_dir: str) -> DataFrame:
    """Train a `sqm_price` model, save it to a new directory, and return held-out predictions.

    Also writes a report there comparing the model's held-out error with a median baseline.
    """
    labelled = filter_plausible_computed_prices(latest_listing_per_slug(apartments))
    labelled = materialize(labelled.select("slug", "sqm_price", *FEATURES))
    training = labelled.filter(~is_held_out())
    model = PRICE_MODEL.train(training, "sqm_price", f"{output_dir}/model")
    predictions = model.transform(labelled.filter(is_held_out()))
    median = training.agg(F.percentile_approx("sqm_price", 0.5)).scalar()
    errors = mean_absolute_errors(
        predictions,
        F.col("sqm_price"),
        model_error=F.col("prediction"),
        median_error=median,
    )
    write_report(apartments.sparkSession, output_dir, errors)
    return predictions.selectExpr(
        "slug", "sqm_price", "prediction AS predicted_sqm_price"
    )


def score_snapshots(apartments: DataFrame, output_dir: str) -> DataFrame:
    """Merge predictions for all pending snapshots into the history table and return the history.

    The first call trains the model on the earliest snapshot, and later runs reuse it. Features are
    versioned before scoring, so a listing that is unchanged for weeks is scored only once.
    """
    days = snapshot_days(apartments)
    model = _load_or_train_model(
        deduplicate_daily_listings(filter_by_days(apartments, days[:1])),
        f"{output_dir}/models",
    )

    def score(versions: DataFrame) -> DataFrame:
        return model.transform(versions).selectExpr(
            *versions.columns, "prediction AS sqm_price"
        )

    history = HistoryTable(
        apartments.sparkSession, f"{output_dir}/history", PREDICTION_SPEC, score
    )
    pending_days = history.pending(days)
    history.merge(
        deduplicate_for_timelines(filter_by_days(apartments, pending_days)),
        pending_days,
    )
    validity_columns = ("effective_from", "effective_to", "is_current")
    return history.read().select("slug", "sqm_price", *validity_columns)


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the apartment price model, and return actual and predicted held-out prices."""
    apartments = read_listings(spark, data_dir, APARTMENTS)
    return train_and_test(apartments, new_scratch_path(spark, "price-model"))


def score_prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every daily apartment snapshot, and return the versioned prediction history."""
    apartments = read_listings(spark, data_dir, APARTMENTS)
    return score_snapshots(apartments, new_scratch_path(spark, "predictions"))


def _load_or_train_model(first_snapshot: DataFrame, models_dir: str) -> PipelineModel:
    """Load the active model, training one if needed. It is marked active only once fully saved."""
    models_folder = Folder(first_snapshot.sparkSession, models_dir)
    existing_names = models_folder.names()
    if _ACTIVE_MODEL_NAME not in existing_names:
        name = f"model-{len(existing_names) + 1}"
        training = materialize(
            filter_plausible_quoted_prices(first_snapshot).select("m2_price", *FEATURES)
        )
        PRICE_MODEL.fit(training, "m2_price").save(f"{models_dir}/{name}")
        models_folder.create_text(_ACTIVE_MODEL_NAME, name)
    return PipelineModel.load(
        f"{models_dir}/{models_folder.read_text(_ACTIVE_MODEL_NAME)}"
    )
