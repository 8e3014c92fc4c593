"""Unregularized least squares for an additive model of categorical effects.

The input has one *cell* per combination of factor levels, with its `weight` and the `mean` of its
rows. The system is rank-deficient, which breaks standard solvers: the effects are not unique, but
the fitted values are.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.groups import GroupProfile
from marketlake.session import MAX_DIRECT_LEVELS, get_size_limit
from marketlake.sources.scratch import materialize, materialize_to_parquet

# The iterative solver converges once every level's mean residual is roughly within this tolerance.
_TOLERANCE = 1e-11

# The solver fails after this many iterations without halving the squared residuals.
_PATIENCE = 100


def fit_additive(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Add `fitted`, the least-squares sum of one effect per factor. Null is treated as a level.

    With few levels, Spark aggregates the normal equations and the driver solves them directly.
    With many, a distributed conjugate gradient solver runs, raising `ArithmeticError` if it stalls.
    """
    cells = materialize(cells)
    limit = get_size_limit(cells.sparkSession, MAX_DIRECT_LEVELS)
    labels = [
        F.to_json(F.struct(factor), {"ignoreNullFields": "false"}) for factor in factors
    ]
    level_rows = (
        cells.select(F.explode(F.array(*labels))).distinct().limit(limit + 1).collect()
    )
    if len(level_rows) > limit:
        return _fit_iteratively(cells, factors)
    return _fit_directly(cells, labels, sorted(label for (label,) in level_rows))


def _fit_directly(
    cells: DataFrame, labels: list[Column], levels: list[str]
) -> DataFrame:
    levels_array = F.from_json(F.lit(json.dumps(levels)), "array<string>")
    index_columns = {
        f"_level_{n}": F.array_position(levels_array, label) - 1
        for n, label in enumerate(labels)
    }
    indexed_cells = cells.withColumns(index_columns)
    pairs = [
        F.struct(F.col(left).alias("i"), F.col(right).alias("j"))
        for left, right in combinations_with_replacement(index_columns, 2)
    ]
    sums = (
        indexed_cells.select(F.inline(F.array(*pairs)), "weight", "mean")
        .groupBy("i", "j")
        .agg(F.sum("weight"), F.sum(F.col("weight") * F.col("mean")))
    )
    i, j, weights, totals = (column.to_numpy() for column in sums.toArrow().columns)
    matrix = np.zeros((len(levels), len(levels)))
    targets = np.zeros(len(levels))
    matrix[i, j] = matrix[j, i] = weights
    targets[i[i == j]] = totals[i == j]
    # Scale to a unit diagonal so that rare levels are not mistaken for the system's null space.
    scale = matrix.diagonal() ** -0.5
    effects = (
        scale
        * np.linalg.lstsq(matrix * np.outer(scale, scale), targets * scale, 1e-12)[0]
    )
    effects_array = F.from_json(F.lit(json.dumps(effects.tolist())), "array<double>")
    fitted = sum(
        F.get(effects_array, F.col(name).cast("int")) for name in index_columns
    )
    return indexed_cells.select(*cells.columns, fitted.alias("fitted"))


def _fit_iteratively(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Fit by conjugate gradient, preconditioned by level weights, with state stored in columns."""
    profiles = [GroupProfile.measure(cells, [factor]) for factor in factors]
    residual_columns = [f"_residual_{n}" for n in range(len(factors))]
    mean_residual = F.expr("sum(weight * (mean - fitted)) / sum(weight)")
    state = cells.withColumns({"fitted": F.lit(0.0), "_direction": F.lit(0.0)})
    previous_sq_norm = np.inf
    reference_sq_norm = np.inf
    stalled_steps = 0
    while stalled_steps < _PATIENCE:
        residuals = state
        for profile, name in zip(profiles, residual_columns, strict=True):
            means = state.groupBy(*profile.keys).agg(mean_residual.alias(name))
            residuals = profile.attach(residuals, means)
        residuals = materialize_to_parquet(residuals)
        squares = " + ".join(f"{name} * {name}" for name in residual_columns)
        sq_norm, max_sq_residual = residuals.selectExpr(
            f"sum(weight * ({squares}))", f"max({squares})"
        ).first()
        if max_sq_residual <= _TOLERANCE**2:
            return residuals.select(*cells.columns, "fitted")
        momentum = F.col("_direction") * (sq_norm / previous_sq_norm)
        direction = sum(map(F.col, residual_columns)) + momentum
        (curvature,) = residuals.agg(
            F.sum(F.col("weight") * direction * direction)
        ).first()
        fitted = F.col("fitted") + direction * (sq_norm / curvature)
        state = residuals.select(
            *cells.columns, fitted.alias("fitted"), direction.alias("_direction")
        )
        previous_sq_norm = sq_norm
        reference_sq_norm, stalled_steps = (
            (sq_norm, 0)
            if sq_norm < reference_sq_norm / 2
            else (reference_sq_norm, stalled_steps + 1)
        )
    raise ArithmeticError(
        f"The effects have stalled at a squared residual of {previous_sq_norm}."
    )
