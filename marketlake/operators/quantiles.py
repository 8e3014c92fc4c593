"""Exact quantiles of groups of any size.

Rows are first counted per distinct value, which Spark pre-aggregates before the shuffle. Quantiles
come from the cumulative counts of this histogram, so no task has to hold all of a group's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.groups import GroupProfile


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one bin per key and distinct value, with its row count as `weight`."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("weight"))


def with_cumulative_weights(
    bins: DataFrame, profile: GroupProfile, value_col: str
) -> DataFrame:
    """Add `weight_before` (the weight of the group's lower bins) and the total `group_weight`."""
    cumulative = profile.sum_before(bins, value_col, weight_before=F.col("weight"))
    return profile.with_totals(cumulative, group_weight=F.sum("weight"))


def lower_quantile(value_col: str, fraction: float) -> Column:
    """Aggregate `with_cumulative_weights` rows to the value at 1-based rank ceil(n * fraction)."""
    return F.max(
        F.when(
            F.col("weight_before") < F.col("group_weight") * fraction, F.col(value_col)
        )
    )


def lower_quantiles(
    bins: DataFrame, profile: GroupProfile, value_col: str, **fractions: float
) -> DataFrame:
    """Return the total `weight` and the named quantiles for each group of a histogram."""
    quantiles = [
        lower_quantile(value_col, q).alias(name) for name, q in fractions.items()
    ]
    cumulative = with_cumulative_weights(bins, profile, value_col)
    return cumulative.groupBy(*profile.keys).agg(
        F.sum("weight").alias("weight"), *quantiles
    )
