"""Land price model that predicts the price per are (100 square metres)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import PLOTS
from marketlake.models.regression import (
    LogLinearModel,
    is_held_out,
    mean_absolute_errors,
)
from marketlake.plans.cleaning.listings import latest_listing_per_slug, read_listings
from marketlake.sources.reports import write_report
from marketlake.sources.scratch import materialize, new_scratch_path

_PLACE = ("district", "micro_district", "land_location")

# Bucket areas by order of magnitude, because values in the wrong unit would bias a linear
# coefficient. Scale up the purpose indicator so regularization barely shrinks its strong effect.
LAND_MODEL = LogLinearModel(
    categories=(*_PLACE, "concat(purpose, floor(log10(land_square)))"),
    numbers=("if(purpose = 'sown', 10, 0)",),
    bounds=PLOTS.plausible_prices,
    shrinkage=5,
)


def train_and_test(plots: DataFrame, output_dir: str) -> DataFrame:
    """Train an `are_price` model, save it to a new directory, and return held-out predictions.

    Also writes a report there comparing the model's held-out log price error with a baseline that
    predicts the median price for the plot's purpose.
    """
    price = F.col("are_price")
    labelled = materialize(
        latest_listing_per_slug(plots)
        .filter(price.between(*PLOTS.plausible_prices))
        .filter("land_square > 0 AND purpose IS NOT NULL")
        .select("slug", "purpose", price.cast("double"), "land_square", *_PLACE)
    )
    training = labelled.filter(~is_held_out())
    model = LAND_MODEL.train(training, "are_price", f"{output_dir}/model")
    predictions = model.transform(labelled.filter(is_held_out()))
    medians = training.groupBy("purpose").agg(
        F.percentile_approx(price, 0.5).alias("median")
    )
    errors = mean_absolute_errors(
        predictions.join(medians, "purpose", "left"),
        F.ln(price),
        model_error=F.ln("prediction"),
        median_error=F.ln("median"),
    )
    write_report(plots.sparkSession, output_dir, errors)
    return predictions.selectExpr(
        "slug", "purpose", "are_price", "prediction AS predicted_are_price"
    )


def plot_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the land price model, and return actual and predicted held-out prices."""
    return train_and_test(
        read_listings(spark, data_dir, PLOTS), new_scratch_path(spark, "land-model")
    )
