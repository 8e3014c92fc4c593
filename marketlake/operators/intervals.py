"""Point-in-time lookups and overlap aggregates on time intervals, without a per-key cross join.

An interval has the long columns `start` (inclusive) and `end` (exclusive).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import sum_where
from marketlake.functions.times import OPEN_END_MICROS
from marketlake.operators.groups import GroupProfile, split_by_group_size
from marketlake.session import MAX_PAIRED_VERSIONS, get_size_limit
from marketlake.sources.scratch import broadcast_if_small, materialize

_LEVELS = f"explode(sequence(0, {OPEN_END_MICROS.bit_length() - 1})) AS _level"


class IntervalIndex:
    """Reusable index for point-in-time lookups of a key's `value`.

    Overlapping intervals are resolved by latest start, then by highest value.

    A key with few intervals stores them in one array. Each interval of a hot key is split into
    aligned blocks whose lengths are powers of two, at most two of each length, and each block
    keeps only its highest-priority value. A timestamp falls in one block of each length, so a
    lookup is an equi-join whose cost does not depend on the number of intervals.
    """

    def __init__(self, intervals: DataFrame, key: str):
        self._key = key
        limit = get_size_limit(intervals.sparkSession, MAX_PAIRED_VERSIONS)
        regular, skewed = split_by_group_size(
            intervals.filter("start < end"), [key], limit
        )
        interval_array = F.collect_list(F.struct("start", "value", "end")).alias(
            "_intervals"
        )
        self._arrays = broadcast_if_small(regular.groupBy(key).agg(interval_array))
        self._blocks = self._crowded_keys = None
        if skewed is not None:
            self._blocks = broadcast_if_small(_resolve_block_overlaps(skewed, key))
            self._crowded_keys = broadcast_if_small(skewed.select(key).distinct())

    def lookup(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add the key's `value` as of `time_col`, dropping rows that no interval covers."""
        covering = (
            f"filter(_intervals, i -> i.start <= {time_col} AND {time_col} < i.end)"
        )
        array_matches = (
            df.join(self._arrays, self._key)
            .select(*df.columns, F.expr(f"array_max({covering}).value AS value"))
            .filter("value IS NOT NULL")
        )
        if self._blocks is None:
            return array_matches
        join_keys = [self._key, time_col]
        block_matches = broadcast_if_small(
            df.join(self._crowded_keys, self._key, "left_semi")
            .select(*join_keys)
            .distinct()
            .selectExpr("*", _LEVELS)
            .withColumn("_block", F.expr(f"shiftright({time_col}, _level)"))
            .join(self._blocks, [self._key, "_level", "_block"])
            .groupBy(*join_keys)
            .agg(F.max("_winner")["value"].alias("value"))
        )
        return array_matches.unionByName(df.join(block_matches, join_keys))


def overlap_totals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate all overlapping pairs of a left and a right interval per key with a sweep line.

    The active intervals do not change between consecutive endpoints, so sums over pairs are
    products of running sums. Intervals must be non-empty, with `is_left` and a positive `factor`.

    With doubles, a huge factor would leave rounding error in the running sum after its interval
    ends. Each pair of magnitudes is therefore swept separately in decimals, which cancel exactly.

    Returns:
        One row per key with `pairs` (the pair count), `length` (the total overlap) and `weighted`
        (the sum of each overlap multiplied by the factors of both intervals).
    """
    is_left, step = F.col("is_left"), F.col("step")
    sides = {"left": is_left, "right": ~is_left}
    signed_factor = F.expr("if(step > 0, digits, -digits)")
    deltas = {"count": step, "factor": signed_factor, "starts": (step > 0).cast("int")}
    sweep_keys = [*keys, "left_scale", "right_scale"]
    events = materialize(
        _explode_by_magnitude(intervals)
        .selectExpr("*", "stack(2, start, 1, end, -1) AS (instant, step)")
        .groupBy(*sweep_keys, "instant")
        .agg(
            *[
                sum_where(is_side, delta).alias(f"{side}_{name}")
                for side, is_side in sides.items()
                for name, delta in deltas.items()
            ]
        )
    )
    profile = GroupProfile.measure(events, sweep_keys)
    running_totals = profile.sum_before(
        profile.max_before(events, "instant", previous=F.col("instant")),
        "instant",
        lefts=F.col("left_count"),
        rights=F.col("right_count"),
        left_sum=F.col("left_factor"),
        right_sum=F.col("right_factor"),
    )
    # Count each pair when its later interval starts, and only once if both start together.
    new_pairs = """left_starts * (rights + right_count) + right_starts * (lefts + left_count)
        - left_starts * right_starts"""
    duration = "if(lefts > 0 AND rights > 0, double(instant - previous), 0)"
    factor_product = "double(left_sum) * double(right_sum) * left_scale * right_scale"
    return running_totals.groupBy(*keys).agg(
        F.expr(f"sum({new_pairs}) AS pairs"),
        F.expr(f"sum({duration} * lefts * rights) AS length"),
        F.expr(f"sum({duration} * {factor_product}) AS weighted"),
    )


def _explode_by_magnitude(intervals: DataFrame) -> DataFrame:
    """Replicate each interval for every scale on the other side.

    `digits` holds the factor divided by its own scale. A scale is a power of 1e10, so doubles
    span about sixty scales and typical prices one or two.
    """
    scale = "pow(1e10D, least(greatest(floor(log10(factor) / 10), -30), 30))"
    scaled = intervals.selectExpr("*", f"{scale} AS scale")
    distinct_scales = scaled.select("is_left", "scale").distinct().collect()
    left_scales = F.lit([row.scale for row in distinct_scales if row.is_left] or [1.0])
    right_scales = F.lit(
        [row.scale for row in distinct_scales if not row.is_left] or [1.0]
    )
    other_scales = F.when(F.col("is_left"), right_scales).otherwise(left_scales)
    return scaled.withColumn("other", F.explode(other_scales)).selectExpr(
        "*",
        "if(is_left, scale, other) AS left_scale",
        "if(is_left, other, scale) AS right_scale",
        "CAST(least(factor / scale, 1e10D) AS decimal(28, 16)) AS digits",
    )


def _resolve_block_overlaps(intervals: DataFrame, key: str) -> DataFrame:
    # At each level, only the first and last fully covered blocks can lack a fully covered parent.
    edge_blocks = (
        "array(if((_first & 1) = 1, _first, NULL), if((_last & 1) = 0, _last, NULL))"
    )
    return (
        intervals.groupBy(key, "start", "end")
        .agg(F.max("value").alias("value"))
        .selectExpr("*", _LEVELS)
        .selectExpr(
            "*",
            "shiftright(start - 1, _level) + 1 AS _first",
            "shiftright(end, _level) - 1 AS _last",
        )
        .filter("_first <= _last")
        .selectExpr("*", f"explode(array_compact({edge_blocks})) AS _block")
        .groupBy(key, "_level", "_block")
        .agg(F.max(F.struct("start", "value")).alias("_winner"))
    )
