"""Log-linear regression and holdout evaluation shared by the price and kitchen models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import null_as_false

HELD_OUT_SUFFIXES = ("0", "1")

# Building years and apartment areas outside these bounds are data entry errors.
PLAUSIBLE_YEARS = (1900, 2030)
PLAUSIBLE_AREAS = (10, 500)


def is_held_out() -> Column:
    """Return whether a listing is held out from training, using a deterministic split on slug."""
    return F.right("slug", F.lit(1)).isin(*HELD_OUT_SUFFIXES)


def role(is_known: Column) -> Column:
    """Assign a listing to an imputation split: `missing`, `held_out` or `training`."""
    return (
        F.when(~null_as_false(is_known), "missing")
        .when(is_held_out(), "held_out")
        .otherwise("training")
    )


def scaled_feature_sql(
    column: str, bounds: tuple[float, float], usual: float, step: float
) -> str:
    """Return SQL for `(column - usual) / step`; null if the value is missing or out of bounds."""
    low, high = bounds
    return f"if({column} BETWEEN {low} AND {high}, ({column} - {usual}) / {step}, NULL)"


BUILDING_YEAR = scaled_feature_sql("year", PLAUSIBLE_YEARS, usual=2000, step=20)


@dataclass(frozen=True)
class LogLinearModel:
    """Ridge regression on the log of a positive target, so effects are multiplicative.

    Attributes:
        categories: SQL expressions for categorical features. Each value, including null, gets a
            coefficient; unseen values contribute 0.
        numbers: SQL expressions for numeric features at roughly unit scale. Each also gets a
            missing-value indicator.
        bounds: Positive lower and upper bounds to which predictions are clipped.
        shrinkage: Regularization strength, as the row count at which a category gets half of its
            observed effect.
    """

    categories: Sequence[str]
    numbers: Sequence[str]
    bounds: tuple[float, float]
    shrinkage: float

    def fit(self, df: DataFrame, target: str) -> PipelineModel:
        """Fit a pipeline that adds `prediction` to raw input, in three passes over the data.

        A constant target yields that constant; empty input yields the geometric mean of the bounds.
        """
        low, high = self.bounds
        summary = df.agg(F.count("*"), F.avg(target), F.stddev_pop(F.ln(target)))
        count, mean, log_stddev = summary.first()
        if not log_stddev:
            constant = mean or math.sqrt(low * high)
            return PipelineModel(
                [_add_columns_transformer(f"double({constant}) AS prediction")]
            )

        numeric_exprs = {f"_number_{i}": sql for i, sql in enumerate(self.numbers)}
        categorical_exprs = [
            *self.categories,
            *(f"isnull({sql})" for sql in self.numbers),
        ]
        tokens = [
            f"concat_ws('=', '{i}', string({sql}))"
            for i, sql in enumerate(categorical_exprs)
        ]
        preprocessor = _add_columns_transformer(
            f"array({', '.join(tokens)}) AS _tokens",
            *(
                f"coalesce(double({sql}), 0) AS {name}"
                for name, sql in numeric_exprs.items()
            ),
        )
        prepared = preprocessor.transform(df).withColumn("_label", F.ln(target))
        # Drop values present in every row: they are uninformative and make the system singular.
        encoder = CountVectorizer(
            inputCol="_tokens", outputCol="_categories", maxDF=count - 0.5
        )
        encoder_model = encoder.fit(prepared)
        assembler = VectorAssembler(
            inputCols=["_categories", *numeric_exprs], outputCol="_features"
        )
        # Spark scales the penalty by the row count and the label's standard deviation.
        regression_model = LinearRegression(
            featuresCol="_features",
            labelCol="_label",
            predictionCol="_log",
            regParam=self.shrinkage * log_stddev / count,
            standardization=False,
        ).fit(assembler.transform(encoder_model.transform(prepared)))
        # Round to two decimals to hide floating-point noise caused by summation order.
        postprocessor = _add_columns_transformer(
            f"round(least(greatest(exp(_log), {low}), {high}), 2) AS prediction"
        )
        return PipelineModel(
            [preprocessor, encoder_model, assembler, regression_model, postprocessor]
        )

    def train(self, df: DataFrame, target: str, model_dir: str) -> PipelineModel:
        """Fit the pipeline, save it with its preprocessing to a new directory, and reload it."""
        self.fit(df, target).save(model_dir)
        return PipelineModel.load(model_dir)


def mean_absolute_errors(
    df: DataFrame, actual: Column, **predictions: Column
) -> dict[str, float]:
    """Return the mean absolute error of each named prediction; empty if there are no rows."""
    errors = [
        F.avg(F.abs(prediction - actual)).alias(name)
        for name, prediction in predictions.items()
    ]
    metrics = df.agg(*errors).collect()[0].asDict()
    return {name: error for name, error in metrics.items() if error is not None}


def _add_columns_transformer(*columns: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")
