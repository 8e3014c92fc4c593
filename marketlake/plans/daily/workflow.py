"""Entry point that runs both daily jobs and registers their six tables in the SQL catalog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import KINDS, ListingKind
from marketlake.plans.daily.job import DailyTables, run_daily
from marketlake.plans.enrichment.calls import ModelCaller
from marketlake.session import run_concurrently
from marketlake.sources.catalog import create_database, qualified_name, register_table
from marketlake.sources.scratch import new_scratch_path

DATABASE = "marketlake"

TABLE_NAMES = tuple(
    name
    for kind in KINDS
    for name in (kind.dimension_table, kind.price_table, kind.summary_table)
)


def run_workflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    days: Sequence[date] | None = None,
    *,
    kinds: Sequence[ListingKind] = KINDS,
    database: str = DATABASE,
    landing_dir: str | None = None,
    caller: ModelCaller | None = None,
    redo: bool = False,
) -> None:
    """Call `run_daily` concurrently for each listing kind and register its tables on success.

    If one job fails, its error is raised only after the other has finished.
    """

    def run_kind(kind: ListingKind) -> None:
        source_options = {"landing_dir": landing_dir, "caller": caller}
        run_daily(spark, kind, data_dir, output_dir, days, redo=redo, **source_options)
        register_tables(spark, output_dir, database, [kind])

    run_concurrently(spark, run_kind, kinds)


def register_tables(
    spark: SparkSession,
    output_dir: str,
    database: str = DATABASE,
    kinds: Sequence[ListingKind] = KINDS,
) -> None:
    """Register the current version of each existing daily table in the catalog."""
    create_database(spark, database, f"{output_dir}/catalog")
    for kind in kinds:
        for name, table in DailyTables(spark, output_dir, kind).by_name().items():
            if table.exists:
                register_table(table, database, name)


def describe_tables(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Return row counts and freshness for the six tables, read through the catalog."""

    def read_as_history(name: str) -> DataFrame:
        df = spark.table(qualified_name(database, name))
        if "is_current" in df.columns:
            return df
        return df.withColumns(
            {"is_current": F.lit(True), "effective_from": F.col("updated_at")}
        )

    table_stats = (
        read_as_history(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if("is_current").alias("current_rows"),
            F.count_distinct("slug").alias("slug_count"),
            F.max("effective_from").alias("last_written"),
        )
        for name in TABLE_NAMES
    )
    return reduce(DataFrame.union, table_stats)


def daily_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both listing kinds into new tables, register them, and return their statistics."""
    run_workflow(spark, data_dir, new_scratch_path(spark, "workflow"))
    return describe_tables(spark)
