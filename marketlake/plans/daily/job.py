"""Daily job that loads the raw snapshots of one listing kind into its three output tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import APARTMENTS, PLOTS, ListingKind
from marketlake.operators.history import HistorySpec
from marketlake.operators.snapshots import filter_by_days, snapshot_days
from marketlake.plans.cleaning.listings import read_listings
from marketlake.plans.cleaning.publishing import clean
from marketlake.plans.cleaning.replies import parse_replies
from marketlake.plans.daily.dimension import dimension_attributes, dimension
from marketlake.plans.daily.summary import market_summary, summary_spec
from marketlake.plans.enrichment.calls import ModelCaller
from marketlake.plans.ingest.landing import read_landed_listings
from marketlake.sources.history_table import RUNS_PER_PASS, HistoryTable
from marketlake.sources.locks import exclusive_run
from marketlake.sources.scratch import new_scratch_path, materialize_to_parquet
from marketlake.sources.tables import read_table
from marketlake.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

WriteListener = Callable[[str], None]


def price_spec(kind: ListingKind) -> HistorySpec:
    """Return the history spec that tracks a listing kind's unit price by slug."""
    return HistorySpec(keys=("slug",), fields=(kind.unit_price,))


class DailyTables:
    """The current versions of a listing kind's three tables in an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str, kind: ListingKind):
        self.kind = kind
        self.dimension = VersionedTable(spark, f"{output_dir}/{kind.dimension_table}")
        self.prices = HistoryTable(
            spark, f"{output_dir}/{kind.price_table}", price_spec(kind)
        )
        self.summary = HistoryTable(
            spark, f"{output_dir}/{kind.summary_table}", summary_spec(kind)
        )

    @property
    def dimension_day(self) -> date:
        """The snapshot date of the dimension table."""
        return date.fromisoformat(self.dimension.notes.get("day", date.min.isoformat()))

    @property
    def started_days(self) -> set[date]:
        """The days merged into at least one history table."""
        return {*self.prices.merged_days, *self.summary.merged_days}

    @property
    def finished_days(self) -> set[date]:
        """The days merged into both history tables."""
        return set(self.prices.merged_days).intersection(self.summary.merged_days)

    def by_name(self) -> dict[str, VersionedTable]:
        """Return the tables keyed by name, in write order."""
        return {
            self.kind.dimension_table: self.dimension,
            self.kind.price_table: self.prices.table,
            self.kind.summary_table: self.summary.table,
        }


def log_write(table_name: str) -> None:
    """Log that a table was published. This is the default `WriteListener`."""
    logger.info("Published a new version of %s.", table_name)


def update_tables(
    listings: DataFrame,
    replies: DataFrame | ModelCaller | Column,
    kind: ListingKind,
    output_dir: str,
    days: Sequence[date] | None = None,
    *,
    redo: bool = False,
    after_write: WriteListener = log_write,
) -> DailyTables:
    """Update the dimension, price history and summary history for a listing kind.

    Each table tracks the runs it contains, so the job is idempotent: it can be restarted at any
    point, and requesting a finished day is a no-op. All pending days are cleaned and merged
    together. If a day arrives out of order, all subsequent days are reprocessed.

    Args:
        listings: Flattened listing rows.
        replies: Stored model replies, a `ModelCaller`, or an extraction rule accepted by
            `apply_corrections`.
        kind: The listing kind.
        output_dir: The directory containing the tables. Missing tables are treated as empty.
        days: The days to process, by default all new ones. A day with no rows is skipped, since
            processing it would delist every listing. Partially completed runs are always included.
        redo: Reprocess finished days and all subsequent days to pick up late rows or replies.
        after_write: Callback invoked with each table's name after it is published.

    Raises:
        AlreadyRunningError: If another run for this listing kind is writing to `output_dir`.
        ValueError: If a day falls within an adopted history, or a later run's snapshot is missing.
    """
    spark = listings.sparkSession
    with exclusive_run(spark, f"{output_dir}/leases/{kind.name}"):
        tables = DailyTables(spark, output_dir, kind)
        run_days = _plan_runs(listings, days, tables, redo)
        if not run_days and tables.summary.table.exists:
            return tables
        if isinstance(replies, ModelCaller):
            # Once a day is written to one table, the others must be built from the same replies.
            frozen_days = () if redo else [tables.dimension_day, *tables.started_days]
            replies_dir = f"{output_dir}/replies/{kind.name}"
            replies = replies.ask_about(
                filter_by_days(listings, run_days), kind, replies_dir, frozen_days
            )
        if not isinstance(replies, Column):
            replies = parse_replies(filter_by_days(replies, run_days), kind)
        cleaned = clean(
            _select_run_rows(listings, run_days, kind),
            replies,
            kind,
            dimension_attributes(kind),
        )
        if len(run_days) > RUNS_PER_PASS:
            cleaned = materialize_to_parquet(cleaned, divided_by="snapshot_date")
        _write_tables(cleaned, run_days, tables, redo, after_write)
        return tables


def run_daily(
    spark: SparkSession,
    kind: ListingKind,
    data_dir: str,
    output_dir: str,
    days: Sequence[date] | None = None,
    *,
    landing_dir: str | None = None,
    caller: ModelCaller | None = None,
    redo: bool = False,
    after_write: WriteListener = log_write,
) -> DailyTables:
    """Run `update_tables` on the listing and reply tables in `data_dir`.

    If `landing_dir` is set, listings are read from its JSON snapshots instead. If `caller` is set,
    replies are requested from its model.
    """
    if landing_dir:
        listings = read_landed_listings(spark, landing_dir, kind)
    else:
        listings = read_listings(spark, data_dir, kind)
    replies = caller or read_table(spark, data_dir, "model_replies")
    return update_tables(
        listings, replies, kind, output_dir, days, redo=redo, after_write=after_write
    )


def apartments_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all apartment snapshots into new tables and return the price history."""
    return run_daily(
        spark, APARTMENTS, data_dir, new_scratch_path(spark, "daily")
    ).prices.read()


def plots_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all land plot snapshots into new tables and return the price history."""
    return run_daily(
        spark, PLOTS, data_dir, new_scratch_path(spark, "daily")
    ).prices.read()


def _plan_runs(
    listings: DataFrame, days: Sequence[date] | None, tables: DailyTables, redo: bool
) -> list[date]:
    """Return the pending days plus any later started days, whose snapshots must still exist."""
    finished_days = set() if redo else tables.finished_days
    if days is None:
        snapshot_date = F.col("snapshot_date")
        is_pending = ~snapshot_date.isin(sorted(finished_days)) & (
            snapshot_date > tables.prices.adopted_until.isoformat()
        )
        run_days = snapshot_days(listings.filter(is_pending))
    else:
        tables.prices.refuse_adopted(days)
        incomplete_days = tables.started_days - tables.finished_days
        run_days = _days_with_rows(
            listings, sorted(incomplete_days.union(days) - finished_days)
        )
    replay_days = sorted(
        day
        for day in tables.started_days.difference(run_days)
        if run_days and day > run_days[0]
    )
    if replay_days and (
        missing_days := set(replay_days).difference(
            snapshot_days(filter_by_days(listings, replay_days))
        )
    ):
        raise ValueError(
            f"Cannot run {run_days[0]} without the snapshot of {min(missing_days)}."
        )
    return sorted([*run_days, *replay_days])


def _days_with_rows(listings: DataFrame, days: Sequence[date]) -> list[date]:
    available_days = snapshot_days(filter_by_days(listings, days))
    for day in sorted(set(days) - set(available_days)):
        logger.warning("There is no snapshot of %s; its run is skipped.", day)
    return available_days


def _select_run_rows(
    listings: DataFrame, run_days: list[date], kind: ListingKind
) -> DataFrame:
    """Select the rows for `run_days`, reading dimension-only columns for just the last day."""
    cleaning_columns = {
        "price_usd",
        kind.area,
        "micro_district",
        *kind.peer_group,
        *kind.market_splits,
    }
    earlier_listings = filter_by_days(listings, run_days[:-1]).drop(
        *set(dimension_attributes(kind)) - cleaning_columns
    )
    return earlier_listings.unionByName(
        filter_by_days(listings, run_days[-1:]), allowMissingColumns=True
    )


def _write_tables(
    cleaned: DataFrame,
    run_days: list[date],
    tables: DailyTables,
    redo: bool,
    after_write: WriteListener,
) -> None:
    """Overwrite the dimension if stale, and update each history from its first unmerged day."""
    kind = tables.kind
    latest_day = max(run_days, default=date.min)
    is_stale = latest_day > tables.dimension_day or (
        redo and latest_day == tables.dimension_day
    )
    if is_stale or not tables.dimension.exists:
        active_listings = dimension(filter_by_days(cleaned, run_days[-1:]), kind)
        tables.dimension.replace(active_listings, notes={"day": latest_day.isoformat()})
        after_write(kind.dimension_table)

    for name, history, snapshots in (
        (kind.price_table, tables.prices, cleaned),
        (kind.summary_table, tables.summary, market_summary(cleaned, kind, run_days)),
    ):
        previous_version = history.table.version
        merged_days = [] if redo else history.merged_days
        history.redo(snapshots, list(dropwhile(merged_days.__contains__, run_days)))
        if history.table.version > previous_version:
            after_write(name)
