"""Top-N selection, deduplication and global ranking."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows for each key.

    Spark applies a rank limit of up to 1000 on both sides of the shuffle, so a hot key sends at
    most `n` rows from each input split. Unused columns are still pruned.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {n}").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` values."""
    return top_n_per_key(df, keys, [F.desc(name) for name in order_by], 1)


def global_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows overall, ranked from 1. Only those rows move to a single task."""
    row_number = F.row_number().over(
        Window.partitionBy(F.spark_partition_id()).orderBy(*order_by)
    )
    return df.orderBy(*order_by).limit(n).coalesce(1).withColumn(rank_col, row_number)


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Sort all rows and number them consecutively from 1, without a single-partition window.

    Each range partition is numbered independently and offset by the sizes of earlier ones. The
    result is in rank order. A materialized tie-breaker lets large sets of ties span partitions.
    """
    with_tiebreaker = materialize(
        df.withColumn("_tie", F.monotonically_increasing_id())
    )
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    sorted_df = materialize(
        with_tiebreaker.orderBy(*order_by, "_tie").withColumns(
            {"_slice": F.spark_partition_id(), "_position": row_index}
        )
    )
    sizes = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    first_ranks = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    rank = F.get(first_ranks, "_slice") + F.col("_position")
    return sorted_df.select(rank.alias(rank_col), *df.columns)
