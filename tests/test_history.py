"""Tests for the SCD Type 2 operator and history table against a run-by-run simulation."""

from dataclasses import replace
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from marketlake.kinds import APARTMENTS, PLOTS
from marketlake.operators.history import (
    HistorySpec,
    apply_runs,
    apply_runs_despite_damage,
)
from marketlake.operators.snapshots import snapshot_days
from marketlake.plans.cleaning.listings import read_listings
from marketlake.plans.history import late_rows
from marketlake.plans.history.compaction import compact
from marketlake.plans.history.merging import catch_up_plot_prices, merge_into_history
from marketlake.plans.history.register import read_register, upsert_register
from marketlake.sources.history_table import RUNS_PER_PASS, HistoryTable
from marketlake.sources.tables import SCHEMAS, read_table
from marketlake.sources.versioned import VersionedTable
from tests import brute_force
from tests.brute_force import apply_history_runs
from tests.builders import add_rows, at, day, plot
from tests.compare import assert_same_rows, to_sorted_rows

SPEC = HistorySpec(keys=("slug",), fields=("sqm_price",))
DAYS = [day(number) for number in (0, 1, 2, 5, 6)]
ABSENT = "absent"


def generate_exhaustive_runs(states=(ABSENT, None, 0.0, 10.0)) -> dict:
    """Generate runs with one key for each possible sequence of states."""
    sequences = list(product(states, repeat=len(DAYS)))
    return {
        run_date: {
            str(key): seq[run]
            for key, seq in enumerate(sequences)
            if seq[run] != ABSENT
        }
        for run, run_date in enumerate(DAYS)
    }


def create_snapshots_df(spark, runs):
    rows = [
        (run_date, key, price)
        for run_date, prices in runs.items()
        for key, price in prices.items()
    ]
    return spark.createDataFrame(
        rows, "snapshot_date date, slug string, sqm_price double"
    )


def create_versions_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["stored_apartment_prices"])


@pytest.mark.parametrize("tombstones", [True, False])
def test_all_five_run_state_sequences_match_simulation(spark, tombstones):
    runs = generate_exhaustive_runs()
    versions_df = apply_runs(
        create_snapshots_df(spark, runs), DAYS, replace(SPEC, tombstones=tombstones)
    )
    assert_same_rows(versions_df, apply_history_runs([], runs, tombstones))


def test_multiple_open_versions_are_updated_independently(spark, any_limits):
    rng, runs = Random(5), generate_exhaustive_runs()
    stored_rows = [
        (str(key), rng.choice((None, 0.0, 10.0, 7.0)), 1.5, at(-9), end, True)
        for key in range(4 ** len(DAYS))
        for end in rng.choices((None, None, at(-3)), k=rng.randrange(4))
    ]
    versions_df = apply_runs_despite_damage(
        create_snapshots_df(spark, runs),
        DAYS,
        SPEC,
        create_versions_df(spark, stored_rows),
    )
    assert_same_rows(versions_df, apply_history_runs(stored_rows, runs))


def test_changes_within_tolerance_accumulate_against_open_version(spark):
    runs = generate_exhaustive_runs((ABSENT, None, 100.0, 100.6, 101.2))
    versions_df = apply_runs(
        create_snapshots_df(spark, runs), DAYS, replace(SPEC, tolerance=0.01)
    )
    assert_same_rows(versions_df, apply_history_runs([], runs, tolerance=0.01))


def test_composite_keys_and_mixed_fields(spark):
    rows = [
        (day(0), "Hill", "sown", 10.0, "a"),
        (day(0), "Hill", "construction", 10.0, "a"),
        (day(1), "Hill", "sown", 10.0, "b"),
        (day(1), "Hill", "construction", 15.0, "a"),
    ]
    schema = (
        "snapshot_date date, place string, purpose string, total double, label string"
    )
    spec = HistorySpec(keys=("place", "purpose"), fields=("total", "label"))
    versions_df = apply_runs(spark.createDataFrame(rows, schema), DAYS[:2], spec)
    assert versions_df.columns[:5] == [
        "place",
        "purpose",
        "total",
        "total_change",
        "label",
    ]
    assert to_sorted_rows(versions_df.filter("is_current")) == [
        ("Hill", "construction", 15.0, 50.0, "a", at(1), None, True),
        ("Hill", "sown", 10.0, 0.0, "b", at(1), None, True),
    ]


def test_incremental_merge_never_rewrites_closed_versions(spark, tmp_path):
    runs = generate_exhaustive_runs()
    snapshots_df = create_snapshots_df(spark, runs)
    closed_folders = set()
    for run_date in DAYS:
        history = HistoryTable(spark, tmp_path, SPEC)
        history.merge(snapshots_df, [run_date])
        assert closed_folders <= set(history.table.folders())
        closed_folders = {
            folder for folder in history.table.folders() if "part=closed" in folder
        }
    assert len(closed_folders) == len(DAYS) - 1
    assert_same_rows(history.read(), apply_history_runs([], runs))
    assert_same_rows(
        history.current(), [row for row in apply_history_runs([], runs) if row[5]]
    )


def test_long_backfill_is_committed_in_batches(spark, tmp_path):
    runs = {
        day(n): {str(key): float(n // key) for key in range(1, 9) if n % (key + 1)}
        for n in range(RUNS_PER_PASS + 5)
    }
    history = HistoryTable(spark, tmp_path, SPEC)
    history.merge(create_snapshots_df(spark, runs), list(runs))
    assert history.table.version == 2
    assert_same_rows(history.read(), apply_history_runs([], runs))


def test_redo_reprocesses_changed_and_missed_days(spark, tmp_path):
    corrected_runs = generate_exhaustive_runs()
    incorrect_runs = {**corrected_runs, DAYS[3]: {"stray": 1.0}}
    history = HistoryTable(spark, tmp_path, SPEC)
    history.merge(create_snapshots_df(spark, incorrect_runs), [*DAYS[:2], *DAYS[3:]])
    history.redo(create_snapshots_df(spark, corrected_runs), DAYS[2:])
    assert history.merged_days == DAYS
    assert_same_rows(history.read(), apply_history_runs([], corrected_runs))


def test_failed_merge_preserves_history_and_retry_is_idempotent(spark, tmp_path):
    stored_rows = [
        ("a", 5.0, 0.0, at(-9), None, True),
        ("a", 4.0, 0.0, at(-12), at(-9), False),
    ]
    runs = {DAYS[0]: {"a": 6.0}, DAYS[1]: {"b": 1.0}}
    stored_df = create_versions_df(spark, stored_rows)
    prices_df = create_snapshots_df(spark, runs)
    failing_df = prices_df.withColumn(
        "sqm_price", F.raise_error("disk full").cast("double")
    )
    with pytest.raises(Exception, match="disk full"):
        merge_into_history(stored_df, failing_df, DAYS[:2], APARTMENTS, tmp_path)
    assert_same_rows(VersionedTable(spark, tmp_path).read(), stored_rows)

    after_retry = merge_into_history(
        stored_df, prices_df, DAYS[:2], APARTMENTS, tmp_path
    )
    after_rerun = merge_into_history(
        stored_df, failing_df, DAYS[:2], APARTMENTS, tmp_path
    )
    assert after_rerun.table.version == after_retry.table.version
    assert_same_rows(after_rerun.read(), apply_history_runs(stored_rows, runs))


def test_catch_up_matches_daily_runs(spark, any_dir):
    rows = brute_force.table(any_dir, PLOTS.listings_table)
    runs = {row["snapshot_date"]: {} for row in rows}
    for row in brute_force.get_latest_daily_rows(rows):
        price = brute_force.value(brute_force.get_usd_entry(row).get("price")) or 0
        area = brute_force.value(row["land_square"]) or 0
        if price > 0 and area > 0:
            runs[row["snapshot_date"]][row["slug"]] = price / area
    stored_rows = [
        tuple(row.values())
        for row in brute_force.table(any_dir, PLOTS.stored_prices_table)
    ]
    assert_same_rows(
        catch_up_plot_prices(spark, any_dir), apply_history_runs(stored_rows, runs)
    )


def test_late_row_repairs_match_full_rebuild(spark, odd_dir, tmp_path):
    listings_df = read_listings(spark, odd_dir, APARTMENTS)
    days = snapshot_days(listings_df)
    table = VersionedTable(spark, tmp_path)
    table.replace(
        late_rows.quoted_price_history(listings_df.filter(~late_rows.is_late()), days)
    )
    repairs = late_rows.find_repairs(table.read(), listings_df, days)
    expected = to_sorted_rows(late_rows.quoted_price_history(listings_df, days))
    assert to_sorted_rows(table.read()) != expected
    for _ in range(2):
        late_rows.apply_repairs(table, repairs)
        assert_same_rows(table.read(), expected)


def test_compaction_keeps_previous_table_version_readable(spark, odd_dir, tmp_path):
    stored_df = read_table(spark, odd_dir, APARTMENTS.stored_prices_table)
    table = VersionedTable(spark, tmp_path)
    table.replace(stored_df)
    compact(table, "sqm_price")
    assert table.read().count() < stored_df.count()
    assert_same_rows(VersionedTable(spark, tmp_path, version=1).read(), stored_df)


def test_register_upserts_late_rows_for_processed_day(spark, tmp_path):
    on_time = [
        plot(1, 0, "a", price=10),
        plot(2, 1, "a", price=20),
        plot(3, 1, "b", price=30),
    ]
    late = [plot(4, 1, "a", price=None), plot(5, 1, "late", price=40)]
    for rows, days in ((on_time, [day(0), day(1)]), (late, [day(1)]), ([], [day(1)])):
        listings_df = read_listings(
            spark, add_rows(tmp_path / "data", plot_listings=rows), PLOTS
        )
        upsert_register(VersionedTable(spark, tmp_path / "register"), listings_df, days)
    assert to_sorted_rows(
        read_register(VersionedTable(spark, tmp_path / "register"))
    ) == [
        ("a", day(0), day(1), 2, "Hill", 10.0, True),
        ("b", day(1), day(1), 1, "Hill", 30.0, True),
        ("late", day(1), day(1), 1, "Hill", 40.0, True),
    ]
