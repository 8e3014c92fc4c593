"""Skew-safe window functions for groups that may be far too large for one task.

A plain window sends each group to one task. `GroupProfile.measure` checks whether that is safe. If
it is not, the same methods range-partition the groups, process each partition independently and
carry running totals across partitions. Callers use one API and get exact results either way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.numbers import all_of
from marketlake.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, get_size_limit
from marketlake.sources.scratch import materialize, materialize_with_size

# Estimated size of one group's aggregates in a broadcast table, excluding its key.
_SUMMARY_BYTES = 64

# Expected sampled rows for a group at the size limit, high enough that sampling will not miss it.
_EXPECTED_SAMPLE_HITS = 200

# A smaller group still causes a straggler if it reaches this fraction and count of sampled rows.
_SKEW_FRACTION = 0.05
_SKEW_SAMPLE_HITS = 4


@dataclass(frozen=True)
class GroupProfile:
    """Size profile of a table grouped by `keys`. Null is treated as a regular key value.

    Attributes:
        oversized: Whether any group has more rows than one task should process.
        few: Whether a table with one row per group is small enough to broadcast.
    """

    keys: tuple[str, ...]
    oversized: bool = False
    few: bool = False

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> GroupProfile:
        """Profile exact group sizes in one aggregation that reads only the key columns."""
        key_bytes = F.octet_length(F.concat_ws("", *keys))
        max_count, summary_bytes = (
            df.groupBy(*keys)
            .count()
            .agg(F.max("count"), F.sum(key_bytes + _SUMMARY_BYTES))
        ).collect()[0]
        spark = df.sparkSession
        return cls(
            tuple(keys),
            oversized=(max_count or 0) > get_size_limit(spark, MAX_GROUP_ROWS),
            few=(summary_bytes or 0) <= get_size_limit(spark, MAX_BROADCAST_BYTES),
        )

    @classmethod
    def probe(cls, df: DataFrame, keys: Sequence[str]) -> GroupProfile:
        """Detect skew in high-cardinality keys by sampling, avoiding the shuffle of a full count.

        Samples a few rows in ten thousand. The estimate only selects one of two exact strategies.
        """
        limit = get_size_limit(df.sparkSession, MAX_GROUP_ROWS)
        fraction = min(_EXPECTED_SAMPLE_HITS / limit, 1.0)
        counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
        max_count, sample_size = (
            n or 0 for n in counts.agg(F.max("count"), F.sum("count")).first()
        )
        is_skewed = max_count >= max(sample_size * _SKEW_FRACTION, _SKEW_SAMPLE_HITS)
        return cls(tuple(keys), oversized=is_skewed or max_count > limit * fraction)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the keys unless a group is oversized, so later steps share one shuffle."""
        return df if self.oversized else df.repartition(*self.keys)

    def attach(self, df: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Left-join a narrow summary table that has at most one row per group."""
        return left_join_null_safe(df, summary_df, self.keys, broadcast=self.few)

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add the named group-level aggregates to each row."""
        if self.oversized:
            agg_exprs = [
                aggregate.alias(name) for name, aggregate in aggregates.items()
            ]
            return self.attach(df, df.groupBy(*self.keys).agg(*agg_exprs))
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def sum_before(self, df: DataFrame, order_col: str, **values: Column) -> DataFrame:
        """Add the named running sums over each group's preceding rows, or 0 for the first row."""
        summed = self._scan(df, order_col, values, F.sum, _null_safe_add)
        return summed.withColumns({name: F.coalesce(name, F.lit(0)) for name in values})

    def max_before(self, df: DataFrame, order_col: str, **values: Column) -> DataFrame:
        """Add the named running maxima over each group's preceding rows, or null if none."""
        return self._scan(df, order_col, values, F.max, F.greatest)

    def _scan(
        self,
        df: DataFrame,
        order_col: str,
        values: dict[str, Column],
        agg_fn: Callable[[Column | str], Column],
        merge_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        def build_running_aggs(keys: Sequence[str]) -> dict[str, Column]:
            window = _preceding_rows_window(keys, order_col)
            return {name: agg_fn(value).over(window) for name, value in values.items()}

        if not self.oversized:
            return df.withColumns(build_running_aggs(self.keys))

        # Range boundaries are sampled, so materialize to give both reads the same partitions.
        partitioned = materialize(
            df.repartitionByRange(*self.keys, order_col).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
        partition_keys = [*self.keys, "_slice"]
        prior_partitions = _preceding_rows_window(self.keys, "_slice")
        offsets = (
            partitioned.groupBy(*partition_keys)
            .agg(*[agg_fn(value).alias(name) for name, value in values.items()])
            .select(
                *partition_keys,
                F.count("*").over(prior_partitions).alias("_earlier"),
                F.struct(
                    *[agg_fn(n).over(prior_partitions).alias(n) for n in values]
                ).alias("_carried"),
            )
            .filter("_earlier > 0")
        )
        # At most one row per partition is broadcast: only its first group can have started earlier.
        joined = left_join_null_safe(
            partitioned.withColumns(build_running_aggs(partition_keys)),
            offsets,
            partition_keys,
            broadcast=True,
        )
        merged_cols = {
            name: merge_fn(F.col(name), F.col("_carried")[name]) for name in values
        }
        return joined.withColumns(merged_cols).drop("_slice", "_earlier", "_carried")


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by the keys, unless a group is too large for one task.

    Later steps that group by a superset of these keys then share one shuffle. With skewed keys,
    each step shuffles separately, after Spark has reduced the oversized group on the map side.
    """
    return GroupProfile.probe(df, keys).gather(df)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those in groups of at most `max_rows` and those in larger groups.

    The second result is None if there are no larger groups. The keys must not be null.
    """
    keys = list(keys)
    hot_keys, size = materialize_with_size(
        df.groupBy(*keys).count().filter(F.col("count") > max_rows)
    )
    if not size:
        return df, None
    return df.join(hot_keys, keys, "left_anti"), df.join(hot_keys, keys, "left_semi")


def left_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], broadcast: bool = False
) -> DataFrame:
    """Left-join with null-safe key equality. Set `broadcast` only after checking the size."""
    aliases = {key: f"_matched_{key}" for key in keys}
    lookup_df = lookup_df.withColumnsRenamed(aliases)
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    joined = df.join(
        F.broadcast(lookup_df) if broadcast else lookup_df, join_condition, "left"
    )
    return joined.drop(*aliases.values())


def _preceding_rows_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)
