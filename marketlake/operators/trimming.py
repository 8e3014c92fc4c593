"""Apply the median rule iteratively within each group to find outliers masked by larger ones.

All work is done on a histogram of the values. A group whose histogram fits in one task is trimmed
to convergence in that task. Larger groups are trimmed across the cluster, one iteration at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.anomalies import (
    DEFAULT_RULE,
    ROUNDING_MARGIN,
    MedianRule,
    filter_comparable_rows,
    exact_baselines,
)
from marketlake.operators.groups import GroupProfile, split_by_group_size
from marketlake.operators.quantiles import histogram
from marketlake.session import MAX_GROUP_ROWS, pickle_module_by_value, get_size_limit
from marketlake.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_to_parquet,
)

pickle_module_by_value(__name__)


def find_outliers_iteratively(
    df: DataFrame, keys: Sequence[str], value_col: str, rule: MedianRule = DEFAULT_RULE
) -> DataFrame:
    """Return the outlier rows, with the 1-based iteration that removed each one as `round`."""
    df = materialize(filter_comparable_rows(df, keys, value_col))
    bins = materialize(histogram(df, keys, value_col))
    regular, oversized = split_by_group_size(
        bins, keys, get_size_limit(df.sparkSession, MAX_GROUP_ROWS)
    )
    outlier_dfs = [_find_outliers_in_pandas(regular, keys, value_col, rule)]
    if oversized is not None:
        outlier_dfs += _find_outliers_distributed(
            oversized, GroupProfile.measure(oversized, keys), value_col, rule
        )
    outliers = broadcast_if_small(reduce(DataFrame.unionByName, outlier_dfs))
    return df.join(outliers, [*keys, value_col])


def _find_outliers_distributed(
    bins: DataFrame, profile: GroupProfile, value_col: str, rule: MedianRule
) -> Iterator[DataFrame]:
    for iteration in count(1):
        flagged = materialize_to_parquet(
            profile.attach(bins, exact_baselines(bins, profile, value_col)).select(
                *bins.columns, rule.is_exceeded_by(value_col).alias("_removed")
            )
        )
        outliers = flagged.where("_removed")
        if outliers.isEmpty():
            return
        yield outliers.select(*profile.keys, value_col, F.lit(iteration).alias("round"))
        with_group_status = profile.with_totals(
            flagged, _unsettled=F.bool_or("_removed")
        )
        bins = with_group_status.where("_unsettled AND NOT _removed").select(
            *bins.columns
        )


def _find_outliers_in_pandas(
    bins: DataFrame, keys: Sequence[str], value_col: str, rule: MedianRule
) -> DataFrame:
    mad_k = rule.mad_k
    min_group_size = rule.min_group_size

    def find_group_outliers(pdf: pd.DataFrame) -> pd.DataFrame:
        log_values = pdf.pop("_log").to_numpy()
        weights = pdf.pop("weight").to_numpy()
        removal_iterations = _removal_iterations(
            log_values, weights, mad_k, min_group_size
        )
        return pdf.assign(round=removal_iterations)[removal_iterations > 0]

    schema = bins.select(*keys, value_col, F.lit(1).alias("round")).schema.toNullable()
    return (
        bins.withColumn("_log", F.ln(value_col))
        .groupBy(*keys)
        .applyInPandas(find_group_outliers, schema)
    )


def _removal_iterations(
    log_values: np.ndarray, weights: np.ndarray, mad_k: float, min_group_size: int
) -> np.ndarray:
    """Return the iteration that removes each bin of one group, or 0 if the bin is kept."""
    removal_iterations = np.zeros(len(log_values), np.int32)
    remaining = np.argsort(log_values)
    for iteration in count(1):
        median = _weighted_lower_median(log_values[remaining], weights[remaining])
        mad = _weighted_lower_median(
            np.abs(log_values[remaining] - median), weights[remaining]
        )
        is_outlier = log_values[remaining] - (median + mad * mad_k) > ROUNDING_MARGIN
        if (
            weights[remaining].sum() < min_group_size
            or mad == 0
            or not is_outlier.any()
        ):
            break
        removal_iterations[remaining[is_outlier]] = iteration
        remaining = remaining[~is_outlier]
    return removal_iterations


def _weighted_lower_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values, kind="stable")
    cumulative_weights = np.cumsum(weights[order])
    return values[
        order[np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)]
    ]
