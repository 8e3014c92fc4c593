"""Scheduler entry points for the jobs that maintain persistent tables.

Batch updates take `(spark, data_dir, folder, days)`, where `days=None` means all dates. Streaming
jobs are constructed with `(spark, data_dir, folder)` and then started. All jobs are idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.times import utc_date
from marketlake.kinds import APARTMENTS, KINDS, ListingKind
from marketlake.models.apartment_prices import score_snapshots
from marketlake.operators.snapshots import filter_by_days, snapshot_days
from marketlake.plans.cleaning.listings import flatten
from marketlake.plans.history.register import upsert_register
from marketlake.plans.ingest.crawl import crawl
from marketlake.plans.ingest.landing import land_snapshots
from marketlake.plans.ingest.responses import read_responses
from marketlake.plans.ingest.typed import ingest_json
from marketlake.plans.market.distinct_listings import store_daily_sketches
from marketlake.plans.quality.quarantine import quarantine
from marketlake.sources.tables import read_table
from marketlake.sources.versioned import VersionedTable
from marketlake.streaming.bargain_alerts import BargainAlertWriter
from marketlake.streaming.json_ingest import JsonIngest
from marketlake.streaming.listing_spells import ListingSessionizer
from marketlake.streaming.market_totals import MarketTotalsMaintainer
from marketlake.streaming.price_cuts import PriceCutMaintainer
from marketlake.streaming.price_history import PriceHistoryMaintainer
from marketlake.streaming.reply_matching import ReplyMatchMaintainer

Days = Sequence[date] | None

# Exploded responses are cached during the write, so backfills process a few days at a time.
RESPONSE_DAYS_PER_BATCH = 7


def _update_landing(
    spark: SparkSession, data_dir: str, folder: str, days: Days
) -> None:
    for responses in _read_response_batches(spark, data_dir, days):
        land_snapshots(responses, folder)


def _update_typed_listings(
    spark: SparkSession, data_dir: str, folder: str, days: Days
) -> None:
    for responses in _read_response_batches(spark, data_dir, days):
        for kind in KINDS:
            ingest_json(responses, kind, f"{folder}/{kind.name}")


def _update_raw_schema(
    spark: SparkSession, data_dir: str, folder: str, days: Days
) -> None:
    crawl(read_responses(spark, data_dir, days), folder)


def _update_quarantine(
    spark: SparkSession, data_dir: str, folder: str, days: Days
) -> None:
    for kind in KINDS:
        quarantine(_read_raw_listings(spark, data_dir, kind, days), kind, folder)


def _update_register(
    spark: SparkSession, data_dir: str, folder: str, days: Days
) -> None:
    for kind in KINDS:
        listings = flatten(_read_raw_listings(spark, data_dir, kind, days), kind)
        register = VersionedTable(spark, f"{folder}/{kind.name}")
        upsert_register(register, listings, snapshot_days(listings))


def _update_sketches(
    spark: SparkSession, data_dir: str, folder: str, days: Days
) -> None:
    listings = _read_raw_listings(spark, data_dir, APARTMENTS, days)
    store_daily_sketches(listings, VersionedTable(spark, folder))


def _predict(spark: SparkSession, data_dir: str, folder: str, days: Days) -> None:
    score_snapshots(
        flatten(_read_raw_listings(spark, data_dir, APARTMENTS, days), APARTMENTS),
        folder,
    )


def _read_response_batches(
    spark: SparkSession, data_dir: str, days: Days
) -> Iterator[DataFrame]:
    if days is None:
        responses = read_table(spark, data_dir, "search_responses")
        days = snapshot_days(
            responses.select(utc_date("fetched_at").alias("snapshot_date"))
        )
    for batch_days in list(batched(sorted(days), RESPONSE_DAYS_PER_BATCH)) or [()]:
        yield read_responses(spark, data_dir, batch_days)


def _read_raw_listings(
    spark: SparkSession, data_dir: str, kind: ListingKind, days: Days
) -> DataFrame:
    raw = read_table(spark, data_dir, kind.listings_table)
    return raw if days is None else filter_by_days(raw, days)


UPDATES = {
    "landing": _update_landing,
    "typed_listings": _update_typed_listings,
    "raw_schema": _update_raw_schema,
    "quarantine": _update_quarantine,
    "register": _update_register,
    "sketches": _update_sketches,
    "predictions": _predict,
}

STREAMS = {
    "json_ingest": JsonIngest,
    "price_history": PriceHistoryMaintainer,
    "market_totals": MarketTotalsMaintainer,
    "price_cut_alerts": PriceCutMaintainer,
    "reply_matching": ReplyMatchMaintainer,
    "bargain_alerts": BargainAlertWriter,
    "listing_spells": ListingSessionizer,
}
