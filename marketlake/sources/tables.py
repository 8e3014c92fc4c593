"""Input table schemas and readers.

Each table is stored in the data directory as `<name>.parquet`, either a single file or a directory.
Large listing and reply tables should be partitioned by `snapshot_date`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.sources.folders import Folder

_LANDED_COLUMNS_DDL = (
    "row_id bigint, snapshot_date date, landed_at timestamp, slug string,"
    " longitude double, latitude double"
)
_CHOICE_TYPE = "struct<double: double, int: int>"
_VALIDITY_COLUMNS_DDL = (
    "effective_from timestamp, effective_to timestamp, is_current boolean"
)
_REPLY_SCHEMA = (
    "reply_id bigint, kind string, slug string, snapshot_date date, replied_at timestamp,"
    " reply string"
)

SCHEMAS = {
    "apartment_listings": f"""
        {_LANDED_COLUMNS_DDL}, prices array<struct<price: {_CHOICE_TYPE}, m2_price: bigint>>,
        square {_CHOICE_TYPE}, kitchen_square {_CHOICE_TYPE}, ceiling_height {_CHOICE_TYPE},
        district string, micro_district string, description string, updated_at string,
        floor int, floors int, year int, toilet int, serie int, rooms int, condition int""",
    "plot_listings": f"""
        {_LANDED_COLUMNS_DDL}, prices array<struct<price: struct<int: int, long: bigint>, are_price: bigint>>,
        land_square {_CHOICE_TYPE}, district string, micro_district string, document array<int>,
        land_location string, description string, updated_at string""",
    "search_responses": """
        fetch_id bigint, kind string, page_id bigint, fetched_at timestamp, http_status int,
        body string""",
    "model_replies": _REPLY_SCHEMA,
    "response_replies": _REPLY_SCHEMA,
    "stored_apartment_prices": f"""
        slug string, sqm_price double, sqm_price_change double, {_VALIDITY_COLUMNS_DDL}""",
    "stored_plot_prices": f"slug string, are_price double, are_price_change double, {_VALIDITY_COLUMNS_DDL}",
    "predicted_prices": f"slug string, sqm_price double, {_VALIDITY_COLUMNS_DDL}",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, f"{data_dir}/{name}.parquet").exists():
        return reader.parquet(f"{data_dir}/{name}.parquet")
    # The file stream source only accepts a single file as a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from the plan."""
    return (
        spark.range(0)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def repartition_if_small(
    df: DataFrame, key: str, static_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a small table by an evenly distributed key before expensive per-row work.

    With no more partitions than cores, a few row groups may hold all the work. Larger tables are
    returned unchanged. For a stream, pass `static_df`, a batch read of the same files, to supply
    the partition count.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if static_df is None else static_df).rdd.getNumPartitions()
    return df if num_partitions > parallelism else df.repartition(parallelism, key)
