"""Classify fetches as successful or failed, and explode successful ones into their elements."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.strict_json import allow_duplicate_keys, list_elements
from marketlake.functions.times import is_on_days, run_time, utc_date
from marketlake.sources.scratch import broadcast_if_small, materialize
from marketlake.sources.tables import read_table, repartition_if_small

# JSON field that holds the listings when the source wraps them in an object.
LIST_FIELD = "list"

HTTP_OK = 200

_PAGE_KEYS = ["kind", "snapshot_date", "page_id"]


def read_responses(
    spark: SparkSession, data_dir: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the responses for `days` (default: all), with enough partitions to use every core."""
    responses = repartition_if_small(
        read_table(spark, data_dir, "search_responses"), "fetch_id"
    )
    return (
        responses
        if days is None
        else responses.filter(is_on_days(F.col("fetched_at"), days))
    )


def read_snapshot_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read files named like `apartments-22022025.json` as responses for that date.

    Use this to ingest an archive that stores one response body per file. Each file is one page.
    """
    files = spark.read.text(
        input_dir,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter=f"*-{'[0-9]' * 8}.json*",
    )
    kind, day = (
        F.regexp_extract("_metadata.file_name", r"(.+)-(\d+)\.json", n) for n in (1, 2)
    )
    file_id = F.xxhash64("_metadata.file_path")
    return files.select(
        file_id.alias("fetch_id"),
        kind.alias("kind"),
        file_id.alias("page_id"),
        run_time(F.to_date(day, "ddMMyyyy")).alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("value").alias("body"),
    )


def parse_fetches(responses: DataFrame) -> DataFrame:
    """Add `snapshot_date` and `elements`, an array holding the JSON text of each list element.

    `elements` is null for a failed fetch: one whose status is not 200, or whose body is not
    strict JSON containing a list. `body` is retained only for failed fetches.
    """
    allow_duplicate_keys(responses.sparkSession)
    elements = F.when(
        F.col("http_status") == HTTP_OK, list_elements(F.col("body"), LIST_FIELD)
    )
    parsed = responses.withColumns(
        {"snapshot_date": utc_date("fetched_at"), "elements": elements}
    )
    return parsed.withColumn("body", F.when(F.col("elements").isNull(), F.col("body")))


def summarize_page_fetches(fetches: DataFrame) -> DataFrame:
    """Count successful (`good`) and `failed` fetches per kind, day and page.

    `winner` is the ID of the latest successful fetch, and `winner_size` is its element count.
    """
    successful_id = F.when(F.isnotnull("elements"), F.col("fetch_id"))
    return materialize(
        fetches.groupBy(*_PAGE_KEYS).agg(
            F.count(successful_id).alias("good"),
            F.count_if(successful_id.isNull()).alias("failed"),
            F.max(successful_id).alias("winner"),
            F.max_by(F.size("elements"), successful_id).alias("winner_size"),
        )
    )


def latest_successful_fetches(fetches: DataFrame, page_stats: DataFrame) -> DataFrame:
    """Return the latest successful fetch of each page, ignoring any later failures.

    `page_stats` comes from `summarize_page_fetches`. Only pages with multiple successful fetches
    are looked up. If that lookup is small enough to broadcast, no response bodies are shuffled.
    """
    refetched = broadcast_if_small(
        page_stats.filter("good > 1").select(*_PAGE_KEYS, "winner")
    )
    successful = fetches.filter("elements IS NOT NULL").join(
        refetched, _PAGE_KEYS, "left"
    )
    return successful.filter("winner IS NULL OR winner = fetch_id")


def explode_fetches(fetches: DataFrame) -> DataFrame:
    """Return one row per element, with its `position` and `text`, and one row per failed fetch.

    `problem` is null for JSON objects (listings) and `not_an_object` for other elements. Failed
    fetches get `bad_status` or `unreadable_body`, with the response body in `text`.
    """
    error_reason = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "bad_status")
        .when(F.col("failed"), "unreadable_body")
        .when(~F.col("text").startswith("{"), "not_an_object")
    )
    return (
        fetches.withColumn("failed", F.col("elements").isNull())
        .select(
            "*",
            F.posexplode(F.coalesce("elements", F.array("body"))).alias(
                "place", "text"
            ),
        )
        .select(
            "fetch_id",
            F.when(~F.col("failed"), F.col("place")).alias("position"),
            "kind",
            "fetched_at",
            "snapshot_date",
            "text",
            error_reason.alias("problem"),
        )
    )
