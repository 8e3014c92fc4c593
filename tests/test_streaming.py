"""Test that streams converge to the batch result regardless of batching, arrival order or restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake.sources import versioned
from marketlake.sources.tables import read_table
from marketlake.streaming.bargain_alerts import BargainAlertWriter
from marketlake.streaming.changes import ChangeTable, batch_slug_scope
from marketlake.streaming.json_ingest import JsonIngest, stream_json_ingest
from marketlake.streaming.listing_spells import ListingSessionizer
from marketlake.streaming.market_totals import MarketTotalsMaintainer
from marketlake.streaming.price_cuts import PriceCutMaintainer
from marketlake.streaming.price_history import PriceHistoryMaintainer
from marketlake.streaming.reply_matching import ReplyMatchMaintainer
from tests.brute_force import (
    load_responses,
    iter_listings,
    number,
    string,
    get_usd_entry,
)
from tests.builders import add_rows, apartment, at, day, plot
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.odd_tables import generate_edge_case_rows

MAINTAINERS = {
    "stream_price_history": PriceHistoryMaintainer,
    "stream_market_totals": MarketTotalsMaintainer,
    "stream_price_cut_alerts": PriceCutMaintainer,
    "stream_reply_matching": ReplyMatchMaintainer,
    "stream_bargain_alerts": BargainAlertWriter,
    "stream_listing_spells": ListingSessionizer,
}


def split_round_robin(rows: list[dict]) -> list[list[dict]]:
    return [rows[start::3] for start in range(3)]


def split_by_arrival(rows: list[dict]) -> list[list[dict]]:
    def get_batch_index(row) -> int:
        arrived_at = row.get("landed_at") or row["replied_at"]
        return (arrived_at > at(4)) + (arrived_at > at(9))

    return [
        [row for row in rows if get_batch_index(row) == batch_index]
        for batch_index in range(3)
    ]


def test_superseding_row_retracts_total_without_rewriting_other_days(spark, tmp_path):
    input_dir = add_rows(
        tmp_path / "data", apartment_listings=[apartment(n, n, "a") for n in range(2)]
    )
    job = MarketTotalsMaintainer(spark, input_dir, tmp_path)
    assert job.catch_up().count() == 2
    add_rows(input_dir, apartment_listings=[apartment(2, 1, "a", square=0)])
    assert to_sorted_rows(job.catch_up()) == [(day(0), "Hill", 1, 50_000.0, 50.0)]
    assert job.table("result").newest_parts == [day(1).isoformat()]


def test_changes_are_compacted_at_write_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_WRITES_PER_PART", 2)
    table = ChangeTable(versioned.VersionedTable(spark, tmp_path), F.lit("all"))
    for price, listing_count in enumerate([300, 200, 1]):
        batch_df = spark.range(listing_count).selectExpr(
            "string(id) AS slug", f"{price} AS price"
        )
        table.revise(batch_df, ["all"], batch_slug_scope(batch_df))
    assert to_sorted_rows(table.read().groupBy("price").count()) == [
        (0, 100),
        (1, 199),
        (2, 1),
    ]
    assert table.table.read().count() == 300 + 2


def test_late_row_retracts_alert_based_on_much_older_price(spark, tmp_path):
    job = PriceCutMaintainer(spark, tmp_path / "data", tmp_path)
    snapshots = []
    for day_index, price in ((0, 1_000), (40, 940), (20, 970)):
        add_rows(
            job.data_dir,
            apartment_listings=[apartment(day_index, day_index, "a", m2_price=price)],
        )
        snapshots.append(to_sorted_rows(job.catch_up()))
    assert snapshots == [[], [("a", day(40), day(0), 1_000, 940, 6.0)], []]


def test_late_row_merges_sessions_and_null_slug_row_closes_them(spark, tmp_path):
    job = ListingSessionizer(spark, tmp_path / "data", tmp_path)
    for day_index, slug in ((0, "a"), (4, "a"), (2, "a"), (7, None)):
        add_rows(job.data_dir, plot_listings=[plot(day_index, day_index, slug)])
    assert to_sorted_rows(job.catch_up(files_per_batch=1)) == [
        ("a", day(0), day(4), 3, True)
    ]


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "data" / "apartment_listings.parquet").mkdir(parents=True)
    job = MarketTotalsMaintainer(spark, tmp_path / "data", tmp_path)
    assert job.catch_up().isEmpty()
    add_rows(job.data_dir, apartment_listings=[apartment(1, 0, "a")])
    assert job.catch_up().count() == 1


def test_stream_reads_date_partitioned_input(spark, odd_dir, tmp_path):
    for name in ReplyMatchMaintainer.inputs:
        writer = read_table(spark, odd_dir, name).write.partitionBy("snapshot_date")
        writer.parquet(f"{tmp_path}/data/{name}.parquet")
    matches_df = ReplyMatchMaintainer(spark, tmp_path / "data", tmp_path).catch_up(
        files_per_batch=5
    )
    assert_matches_sql(matches_df, "stream_reply_matching", odd_dir)


def expected_json_records(data_dir) -> list[tuple]:
    return [
        (
            *(response["fetch_id"], position, response["kind"], response["fetched_at"]),
            string(listing.get("slug")),
            number(get_usd_entry(listing).get("price")),
            number(
                listing.get(
                    "square" if response["kind"] == "apartments" else "land_square"
                )
            ),
        )
        for response in load_responses(data_dir)
        for position, listing in iter_listings(response)
    ]


def test_json_ingest_matches_python_reference(spark, any_dir):
    assert_same_rows(stream_json_ingest(spark, any_dir), expected_json_records(any_dir))


def test_json_ingest_resumes_and_quarantines(spark, tmp_path):
    for batch in split_round_robin(generate_edge_case_rows(seed=2)["search_responses"]):
        input_dir = add_rows(tmp_path / "data", search_responses=batch)
        job = JsonIngest(spark, input_dir, tmp_path)
        job.catch_up()
    assert_same_rows(job.catch_up(), expected_json_records(input_dir))
    failed = [
        (row["fetch_id"], row["body"])
        for row in load_responses(input_dir)
        if row["elements"] is None
    ]
    quarantined_df = job.read_quarantine().filter("position IS NULL")
    assert_same_rows(quarantined_df.select("fetch_id", "text"), failed)
