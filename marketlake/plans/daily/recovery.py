"""Recovery drill: fail the daily job between two writes, restart it, and report version counts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.times import utc_date
from marketlake.kinds import PLOTS, ListingKind
from marketlake.operators.snapshots import snapshot_dates_df, snapshot_days
from marketlake.plans.daily.job import DailyTables, run_daily
from marketlake.sources.history_table import HistoryTable
from marketlake.sources.reports import row_counts
from marketlake.sources.scratch import new_scratch_path
from marketlake.sources.tables import read_table

logger = logging.getLogger(__name__)


class InjectedFailureError(RuntimeError):
    """Raised by the recovery drill to simulate a job failure."""


def run_recovery_drill(
    spark: SparkSession,
    kind: ListingKind,
    data_dir: str,
    output_dir: str,
    days: Sequence[date],
) -> DailyTables:
    """Process `days`, failing the last one between the price history and summary history writes.

    Every table is read immediately after the failure. The job is then restarted from persisted
    state alone, and the last day is requested again to exercise idempotency. The final tables
    should match those of an uninterrupted run.
    """

    def fail_after_price_write(table_name: str) -> None:
        if table_name == kind.price_table:
            raise InjectedFailureError

    run_daily(spark, kind, data_dir, output_dir, days[:-1])
    with suppress(InjectedFailureError):
        run_daily(
            spark,
            kind,
            data_dir,
            output_dir,
            days[-1:],
            after_write=fail_after_price_write,
        )
    tables_at_failure = DailyTables(spark, output_dir, kind).by_name()
    counts = row_counts(
        **{name: table.read() for name, table in tables_at_failure.items()}
    )
    logger.info("Rows that can be read at the stop: %s", counts)
    run_daily(spark, kind, data_dir, output_dir)
    return run_daily(spark, kind, data_dir, output_dir, days[-1:])


def version_counts_by_run(history: HistoryTable, table_name: str) -> DataFrame:
    """Count the versions opened, closed and left open by each run merged into a history table."""
    version_events = history.read().selectExpr(
        "stack(2, effective_from, 1, 0, effective_to, 0, 1) AS (instant, opened, closed)"
    )
    zero_counts = snapshot_dates_df(
        version_events.sparkSession, history.merged_days
    ).selectExpr("*", "0", "0")
    cumulative_window = Window.partitionBy("table_name").orderBy("snapshot_date")
    return (
        version_events.filter("instant IS NOT NULL")
        .select(utc_date("instant").alias("snapshot_date"), "opened", "closed")
        .union(zero_counts)
        .groupBy(F.lit(table_name).alias("table_name"), "snapshot_date")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn(
            "open_after", F.sum(F.expr("opened - closed")).over(cumulative_window)
        )
    )


def resume_interrupted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recovery drill for plots and return per-run version counts for both histories."""
    days = snapshot_days(read_table(spark, data_dir, PLOTS.listings_table))
    tables = run_recovery_drill(
        spark, PLOTS, data_dir, new_scratch_path(spark, "drill"), days
    )
    price_counts = version_counts_by_run(tables.prices, PLOTS.price_table)
    return price_counts.union(
        version_counts_by_run(tables.summary, PLOTS.summary_table)
    )
