"""Helpers for batching, repartitioning and staging an operator's intermediate results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.scratch import new_scratch_path

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_GROUPS_PER_TASK = 32


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MiB, unless a limit is already configured.

    A Python worker holds several copies of a batch, and text batches default to tens of megabytes.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def repartition_round_robin(
    df: DataFrame, group_col: str, num_groups: int
) -> DataFrame:
    """Distribute groups of a few megabytes each evenly across partitions.

    `group_col` holds group ids below `num_groups`. Hash partitioning would give some tasks several
    times as many groups as others. The partition count follows the session's shuffle partitions,
    capped at `num_groups`, and is raised as needed so that per-task load stays bounded.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        min(num_groups, shuffle_partitions), math.ceil(num_groups / _GROUPS_PER_TASK)
    )
    return df.repartitionById(num_tasks, (F.col(group_col) % num_tasks).cast("int"))


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to scratch storage that stays readable after the operator returns."""
    return _written(df, new_scratch_path(df.sparkSession, "result"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materializes DataFrames in a new directory, deleted on exit."""
    use_small_batches(spark)
    staging_dir = new_scratch_path(spark, "work")
    table_ids = count()
    try:
        yield lambda df: _written(df, f"{staging_dir}/{next(table_ids)}")
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(staging_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    The table replaces the upstream shuffle files, so Spark can clean them up immediately.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
