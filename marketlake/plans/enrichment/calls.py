"""Send correction requests to a user-supplied text model and record its replies."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from queue import Empty, SimpleQueue
from threading import Thread

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.times import day_array
from marketlake.kinds import ListingKind, union_of_kinds
from marketlake.operators.snapshots import snapshot_days
from marketlake.plans.cleaning.listings import read_listings
from marketlake.plans.enrichment.offline_model import offline_model
from marketlake.plans.enrichment.requests import plan_requests
from marketlake.session import pickle_module_by_value
from marketlake.sources.scratch import materialize, new_scratch_path
from marketlake.sources.versioned import VersionedTable

pickle_module_by_value(__name__)

TextModel = Callable[[str], str]

PARALLEL_CALLS = 8
TIMEOUT_SECONDS = 120.0

_LISTING_KEYS = ["kind", "slug", "snapshot_date"]
_REQUEST_KEYS = [*_LISTING_KEYS, "request_digest"]
_OUTCOME_SCHEMA = """
    kind string, slug string, snapshot_date date, request_digest string, replied_at timestamp,
    reply string, error string"""

# The high bits of a reply ID store the table version, so a retry always gets a higher ID.
_VERSION_BIT = 44


@dataclass(frozen=True)
class ModelCaller:
    """A text model client with limits on call count, concurrency, duration and prompt size.

    Attributes:
        model: A function from request to reply, called from multiple threads on the executors.
        budget: Maximum number of calls per kind and day. Unlimited by default.
        parallel_calls: Maximum number of calls awaited concurrently across the cluster.
        timeout_seconds: How long to wait for a call before recording it as failed.
        excerpt_length: Maximum description length per request, in code points. No limit by default.
    """

    model: TextModel
    budget: int | None = None
    parallel_calls: int = PARALLEL_CALLS
    timeout_seconds: float = TIMEOUT_SECONDS
    excerpt_length: int | None = None

    def requests_about(self, listings: DataFrame, kind: ListingKind) -> DataFrame:
        """Build correction requests for the flagged rows of the flattened listings."""
        return plan_requests(listings, kind, self.budget, self.excerpt_length)

    def ask_about(
        self,
        listings: DataFrame,
        kind: ListingKind,
        root: str,
        closed_days: Sequence[date] = (),
    ) -> DataFrame:
        """Build requests with `requests_about` and send them with `record_replies`."""
        requests = self.requests_about(listings, kind).withColumn(
            "kind", F.lit(kind.name)
        )
        return self.record_replies(requests, root, closed_days)

    def record_replies(
        self, requests: DataFrame, root: str, closed_days: Sequence[date] = ()
    ) -> DataFrame:
        """Send the requests that have no reply in the table at `root`, skipping `closed_days`.

        Returns all recorded outcomes of the given requests, with each day's `skipped` count. A
        stored reply is not reused if the listing's text or figures have changed. Failed calls are
        recorded with their `error`, and a rerun retries only those.
        """
        table = VersionedTable(requests.sparkSession, root)
        requests = materialize(
            requests.withColumn("request_digest", F.sha2("request", 256))
        )
        days = [day.isoformat() for day in snapshot_days(requests)]
        pending = requests.where(
            ~F.array_contains(day_array(closed_days), F.col("snapshot_date"))
        )
        if table.exists:
            answered = table.read(days).where("reply IS NOT NULL")
            pending = pending.join(answered, _REQUEST_KEYS, "left_anti")
        reply_id = F.monotonically_increasing_id() + (table.version << _VERSION_BIT)
        outcomes = _call_model_concurrently(
            pending, self.model, self.parallel_calls, self.timeout_seconds
        )
        table.append(
            outcomes.select(reply_id.alias("reply_id"), "*"), F.col("snapshot_date")
        )
        return table.read(days).join(
            requests.select(*_REQUEST_KEYS, "skipped"), _REQUEST_KEYS
        )


def call_correction_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model: TextModel = offline_model,
    budget: int | None = None,
) -> DataFrame:
    """Call a model (offline by default) for every flagged listing and record the replies.

    `budget` limits the calls per kind and day, and `skipped` counts the listings over that limit.
    """
    caller = ModelCaller(model, budget)
    requests = union_of_kinds(
        spark,
        lambda kind: caller.requests_about(read_listings(spark, data_dir, kind), kind),
    )
    outcomes = caller.record_replies(requests, new_scratch_path(spark, "replies"))
    return outcomes.select(*_LISTING_KEYS, "reply", "error", "skipped")


def _call_model_concurrently(
    requests: DataFrame, model: TextModel, concurrency: int, timeout: float
) -> DataFrame:
    """Return one outcome per request, using a total of `concurrency` threads across all tasks."""
    num_tasks = min(concurrency, requests.sparkSession.sparkContext.defaultParallelism)

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        num_threads = len(
            range(TaskContext.get().partitionId(), concurrency, num_tasks)
        )
        with ThreadPoolExecutor(num_threads) as pool:
            for batch in batches:
                outcomes = pool.map(
                    lambda text: _call_with_timeout(model, text, timeout),
                    batch.pop("request"),
                )
                yield batch.join(
                    pd.DataFrame(outcomes, columns=["replied_at", "reply", "error"])
                )

    partitioned_requests = requests.select(*_REQUEST_KEYS, "request").repartition(
        num_tasks
    )
    return partitioned_requests.mapInPandas(process_partition, _OUTCOME_SCHEMA)


def _call_with_timeout(
    model: TextModel, request: str, timeout: float
) -> tuple[pd.Timestamp, str | None, str | None]:
    """Call the model and return `(replied_at, reply, error)`.

    An exception in the model fails only this request. A timed-out call is not cancelled.
    """
    outcomes = SimpleQueue()

    def call_model() -> None:
        try:
            outcomes.put((model(request).encode(errors="replace").decode(), None))
        except Exception as exc:
            outcomes.put((None, repr(exc)))

    Thread(target=call_model, daemon=True).start()
    try:
        reply, error = outcomes.get(timeout=timeout)
    except Empty:
        reply, error = None, repr(TimeoutError(f"no reply within {timeout:g} s"))
    return pd.Timestamp.now("UTC"), reply, error
