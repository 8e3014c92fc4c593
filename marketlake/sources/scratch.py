"""Materialize intermediate results to storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from marketlake.session import MAX_BROADCAST_BYTES, get_size_limit

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session that names none falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="marketlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root, for jobs without an output location."""
    return f"{get_scratch_root(spark)}/marketlake/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, divided_by: str | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet so that Spark gets accurate size statistics.

    Use this instead of `materialize` in loops. A checkpoint retains the size estimate, which every
    join multiplies, so after a dozen iterations the planner stalls on numbers with millions of
    digits. `divided_by` is an optional partition column, which enables partition pruning.
    """
    path = new_scratch_path(df.sparkSession, "step")
    if divided_by:
        df.hint("rebalance", divided_by).write.partitionBy(divided_by).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a join input and return it, broadcast if small, with its size in bytes.

    AQE would detect a small side on its own, but only after shuffling the large one. Its skew join
    optimization also applies only if neither side comes directly from an aggregation.
    """
    df = materialize(df)
    row_size_sql = " + ".join(
        _size_in_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    size_bytes = df.selectExpr(f"sum({row_size_sql})").first()[0] or 0
    is_small = size_bytes <= get_size_limit(df.sparkSession, MAX_BROADCAST_BYTES)
    return F.broadcast(df) if is_small else df, size_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join input and broadcast it if small. See `materialize_with_size`."""
    return materialize_with_size(df)[0]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame that feeds several writes. Lost blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _size_in_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size: an 8-byte slot plus any variable-length data."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType | MapType | StructType):
        return _size_in_bytes_sql(f"to_json({expr})", StringType())
    return "8"
