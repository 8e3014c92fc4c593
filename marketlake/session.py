"""Spark session setup for the CLI, and library configuration settings."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.marketlake.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.marketlake.maxBroadcastBytes"
MAX_PAIRED_VERSIONS = "spark.marketlake.maxPairedVersions"
MAX_DIRECT_LEVELS = "spark.marketlake.maxDirectLevels"

# Each limit selects between two exact execution strategies and never affects results.
DEFAULT_LIMITS = {
    MAX_GROUP_ROWS: 500_000,
    MAX_BROADCAST_BYTES: 32 * 1024 * 1024,
    MAX_PAIRED_VERSIONS: 256,
    MAX_DIRECT_LEVELS: 2_000,
}

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("marketlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Read a limit from the session config, falling back to `DEFAULT_LIMITS`."""
    return int(spark.conf.get(config_key, str(DEFAULT_LIMITS[config_key])))


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], inputs: Sequence[T]
) -> list[R]:
    """Run a job on a few inputs concurrently, one thread each, to use otherwise idle cores.

    An exception is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(len(inputs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in inputs
        ]
    return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
