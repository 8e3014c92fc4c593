"""Read and write daily Parquet files whose schemas vary by kind and gain columns over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.sources.folders import Folder
from marketlake.sources.tables import empty_frame


def append_daily_files(df: DataFrame, root: str, kind: str) -> None:
    """Append rows under `kind=<kind>/snapshot_date=<day>` without enforcing a schema."""
    with_kind = df.withColumn("kind", F.lit(kind))
    with_kind.write.mode("append").partitionBy("kind", "snapshot_date").parquet(root)


def read_file_tree(
    spark: SparkSession, root: str, expected_ddl: str | None = None
) -> DataFrame:
    """Read all files under `root` as one table, merging their schemas by column name.

    `column=value` directories become partition columns, and columns missing from a file are null.
    Columns in `expected_ddl` come first and are included even if no file contains them.
    """
    expected_schema = StructType.fromDDL(expected_ddl) if expected_ddl else StructType()
    empty_df = empty_frame(spark, expected_schema)
    if not Folder(spark, root).names():
        return empty_df
    parquet_df = spark.read.option("mergeSchema", True).parquet(root)
    return empty_df.unionByName(parquet_df, allowMissingColumns=True)


def read_all_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read all `.parquet` files under `root`, without partition discovery."""
    return spark.read.parquet(
        root, mergeSchema=True, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
