"""Detect outliers using fixed bounds and per-group median absolute deviation (MAD).

Prices are right-skewed, so deviations are computed on a log scale. The group rule flags only high
values, because the most common error, an understated area, inflates the unit price.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import all_of, null_as_false
from marketlake.operators.groups import GroupProfile
from marketlake.operators.quantiles import (
    histogram,
    lower_quantile,
    with_cumulative_weights,
)
from marketlake.sources.scratch import materialize

# A log value must exceed its threshold by this much, so rounding cannot flag a boundary value.
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class MedianRule:
    """Flags values more than `mad_k` MADs above the group median on a log scale.

    Groups with fewer than `min_group_size` rows or a MAD of zero are skipped.
    """

    mad_k: float = 3.0
    min_group_size: int = 8

    def log_threshold(self) -> Column:
        """Compute the log-scale threshold from the baseline columns; null for skipped groups."""
        is_eligible = F.expr(f"group_size >= {self.min_group_size} AND log_mad > 0")
        return F.when(is_eligible, F.col("log_median") + F.col("log_mad") * self.mad_k)

    def is_exceeded_by(self, value_col: str) -> Column:
        """Return whether the value exceeds the threshold for its row's baseline; never null."""
        return null_as_false(F.ln(value_col) - self.log_threshold() > ROUNDING_MARGIN)


DEFAULT_RULE = MedianRule()


def filter_comparable_rows(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Keep rows with a positive value and no null grouping key."""
    return df.filter(
        all_of([F.col(value_col) > 0, *(F.col(key).isNotNull() for key in keys)])
    )


def exact_baselines(
    value_counts: DataFrame, profile: GroupProfile, value_col: str
) -> DataFrame:
    """Compute `group_size`, `log_median` and `log_mad` per histogram group, using lower medians."""
    log_values = with_cumulative_weights(
        value_counts.withColumn("_log", F.ln(value_col)), profile, "_log"
    )
    deviations = profile.with_totals(
        log_values, log_median=lower_quantile("_log", 0.5)
    ).select(
        *profile.keys,
        "weight",
        "log_median",
        F.expr("abs(_log - log_median) AS _distance"),
    )
    return (
        with_cumulative_weights(deviations, profile, "_distance")
        .groupBy(*profile.keys)
        .agg(
            F.sum("weight").alias("group_size"),
            F.max("log_median").alias("log_median"),
            lower_quantile("_distance", 0.5).alias("log_mad"),
        )
    )


def approximate_baselines(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int
) -> DataFrame:
    """Approximate `exact_baselines` with mergeable sketches; rank error is up to n / accuracy."""
    log_values = materialize(
        filter_comparable_rows(df, keys, value_col).select(
            *keys, F.ln(value_col).alias("_log")
        )
    )
    medians = materialize(
        log_values.groupBy(*keys).agg(
            F.percentile_approx("_log", 0.5, accuracy).alias("log_median")
        )
    )
    deviation = F.abs(F.col("_log") - F.col("log_median"))
    return (
        GroupProfile.measure(medians, keys)
        .attach(log_values, medians)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("group_size"),
            F.max("log_median").alias("log_median"),
            F.percentile_approx(deviation, 0.5, accuracy).alias("log_mad"),
        )
    )


def is_outside(value_col: str, bounds: tuple[float, float]) -> Column:
    """Return whether the value is outside the inclusive bounds; never null."""
    return null_as_false(~F.col(value_col).between(*bounds))


def flag_anomalies(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    bounds: tuple[float, float],
    rule: MedianRule = DEFAULT_RULE,
) -> DataFrame:
    """Add the `outside_prior` and `above_group` flags, and `is_anomaly`, their logical OR.

    Baselines are computed from a histogram of the values and broadcast when small enough, which
    avoids shuffling the input rows by group.
    """
    value_counts = materialize(
        histogram(filter_comparable_rows(df, keys, value_col), keys, value_col)
    )
    profile = GroupProfile.measure(value_counts, keys)
    return (
        profile.attach(
            df, materialize(exact_baselines(value_counts, profile, value_col))
        )
        .select(
            *df.columns,
            is_outside(value_col, bounds).alias("outside_prior"),
            rule.is_exceeded_by(value_col).alias("above_group"),
        )
        .withColumn("is_anomaly", F.expr("outside_prior OR above_group"))
    )
