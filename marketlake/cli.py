"""Turn daily snapshots of a property market into history, reports and models."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from marketlake.kinds import APARTMENTS, KINDS
from marketlake.plans.daily.job import DailyTables
from marketlake.plans.daily.late_data import reprocess_late_data
from marketlake.plans.daily.workflow import (
    DATABASE,
    TABLE_NAMES,
    register_tables,
    run_workflow,
)
from marketlake.plans.enrichment.calls import (
    PARALLEL_CALLS,
    TIMEOUT_SECONDS,
    ModelCaller,
)
from marketlake.plans.history.previews import preview
from marketlake.plans.history.stored import listing_lookup
from marketlake.plans.ingest.landing import land_snapshots
from marketlake.plans.ingest.raw_catalog import register_snapshots
from marketlake.plans.ingest.responses import read_snapshot_files
from marketlake.plans.market.bargains import read_published_listings, rank_by_ratio
from marketlake.registry import all_jobs
from marketlake.session import build_session
from marketlake.sources.file_tree import read_all_files
from marketlake.sources.tables import read_table
from marketlake.upkeep import STREAMS, UPDATES

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. A resulting table is saved if `--save` is given, and otherwise shown."""
    options = _parser().parse_args(argv)
    if options.name == "list":
        for name, job in sorted(all_jobs().items()):
            print(f"{name:30} {job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marketlake").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in options.conf)
    result = options.command(spark or build_session(options.master, settings), options)
    if result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(options.show, truncate=60)


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the dimension, price history and market history of each kind up to date."""
    caller = None
    if options.model:
        limits = (
            options.budget,
            options.parallel_calls,
            options.timeout,
            options.excerpt_length,
        )
        caller = ModelCaller(resolve_name(options.model), *limits)
    run_workflow(
        spark,
        options.data,
        options.tables,
        options.day,
        kinds=[kind for kind in KINDS if options.kind in (None, kind.name)],
        database=options.database,
        landing_dir=options.landing,
        caller=caller,
        redo=options.redo,
    )


def _mend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Redo the days for which rows or replies have arrived since an instant, by default in UTC."""
    since = options.since.replace(tzinfo=options.since.tzinfo or UTC)
    for kind in KINDS:
        reprocess_late_data(spark, kind, options.data, options.tables, since)
    register_tables(spark, options.tables, options.database)


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start the price histories from the stored ones in the input, before the first daily run."""
    for kind in KINDS:
        stored = read_table(spark, options.data, kind.stored_prices_table)
        DailyTables(spark, options.tables, kind).prices.adopt(stored)


def _land(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Land an archive of JSON files that are named like apartments-22022025.json."""
    root = f"{options.tables}/landing"
    report = land_snapshots(read_snapshot_files(spark, options.archive), root)
    register_snapshots(spark, root, options.database)
    return report


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take days into one of the tables that are kept beside the daily ones."""
    root = f"{options.tables}/{options.table}"
    UPDATES[options.table](spark, options.data, root, options.day)
    if options.table == "landing":
        register_snapshots(spark, root, options.database)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming job. Without an interval, it catches up and gives its result."""
    job = STREAMS[options.job](spark, options.data, f"{options.tables}/{options.job}")
    job.start(options.interval, options.files_per_batch).awaitTermination()
    return job.read()


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the listed jobs over the whole input."""
    return all_jobs()[options.job](spark, options.data)


def _preview(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """The first 100 rows of one of the daily tables."""
    register_tables(spark, options.tables, options.database)
    return preview(spark, options.database, options.table)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Query the daily tables and the landed snapshots by their names."""
    register_tables(spark, options.tables, options.database)
    register_snapshots(spark, f"{options.tables}/landing", options.database)
    spark.catalog.setCurrentDatabase(options.database)
    return spark.sql(options.statement)


def _files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """All Parquet files at any depth below a folder, as one table."""
    return read_all_files(spark, options.folder)


def _bargains(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rank the published apartments by asking price over predicted price."""
    offers = read_published_listings(DailyTables(spark, options.tables, APARTMENTS))
    return rank_by_ratio(offers, read_table(spark, options.data, "predicted_prices"))


def _lookup(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """All stored asking prices and predictions of one apartment."""
    return listing_lookup(spark, options.data, slug=options.slug)


def _parser() -> argparse.ArgumentParser:
    data, tables, database, days, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument("--data", required=True, help="the folder of the input tables")
    tables.add_argument(
        "--tables", required=True, help="the folder of the written tables"
    )
    database.add_argument(
        "--database", default=DATABASE, help="their database in the catalog"
    )
    days.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="repeatable; all days by default",
    )
    result.add_argument("--save", help="a new folder for the whole result, as Parquet")
    result.add_argument(
        "--show", type=int, default=100, help="rows to print if it is not saved"
    )

    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="name", required=True)
    commands.add_parser("list", help="Name the jobs that `run` takes.")

    def add(
        command: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.removeprefix("_")
        purpose = command.__doc__
        added = commands.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        added.set_defaults(command=command)
        return added

    daily = add(_daily, data, tables, database, days)
    daily.add_argument(
        "--kind", choices=[kind.name for kind in KINDS], help="both by default"
    )
    daily.add_argument("--redo", action="store_true", help="run finished days again")
    daily.add_argument(
        "--landing", help="take the listings from the JSON landed in this folder"
    )
    daily.add_argument("--model", metavar="MODULE:FUNCTION", help="a text model to ask")
    daily.add_argument(
        "--budget", type=int, help="calls per kind and day; no limit by default"
    )
    daily.add_argument(
        "--excerpt-length", type=int, help="characters sent of each description"
    )
    daily.add_argument(
        "--parallel-calls", type=int, default=PARALLEL_CALLS, help="for each kind"
    )
    daily.add_argument(
        "--timeout", type=float, default=TIMEOUT_SECONDS, help="seconds for a call"
    )
    mend = add(_mend, data, tables, database)
    mend.add_argument("--since", type=datetime.fromisoformat, required=True)
    add(_adopt, data, tables)
    add(_land, tables, database, result).add_argument("archive")
    add(_update, data, tables, database, days).add_argument("table", choices=UPDATES)
    stream = add(_stream, data, tables, result)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--interval", help='keep running, with a batch every "5 minutes" or so'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="split a backlog into batches"
    )
    add(_run, data, result).add_argument("job", choices=all_jobs(), metavar="JOB")
    add(_preview, tables, database, result).add_argument("table", choices=TABLE_NAMES)
    add(_sql, tables, database, result).add_argument("statement")
    add(_files, result).add_argument("folder")
    add(_bargains, data, tables, result)
    add(_lookup, data, result).add_argument("slug")
    return parser
