"""Tests for the daily jobs: incremental runs, recovery, reprocessing and catalog registration."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import AnalysisException

from marketlake.kinds import APARTMENTS, PLOTS
from marketlake.plain_sql import plain_sql
from marketlake.plans.daily.job import DailyTables, run_daily
from marketlake.plans.daily.late_data import redo_late_day
from marketlake.plans.daily.workflow import run_workflow
from marketlake.plans.enrichment.calls import ModelCaller
from marketlake.plans.enrichment.offline_model import offline_model
from marketlake.sources.history_table import RUNS_PER_PASS
from marketlake.sources.locks import AlreadyRunningError, exclusive_run
from marketlake.sources.tables import read_table
from tests.builders import add_rows, apartment, at, day, plot, version
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows, run_sql
from tests.odd_tables import DAYS, generate_edge_case_rows


def assert_tables_match_sql(tables: DailyTables, data_dir: str) -> None:
    kind = tables.kind.name
    assert_matches_sql(tables.dimension.read(), f"{kind}_dimension", data_dir)
    assert_matches_sql(tables.prices.read(), f"{kind}_daily_run", data_dir)
    assert_matches_sql(tables.summary.read(), f"{kind}_market_history", data_dir)


def stop(table_name: str) -> None:
    raise InterruptedError(table_name)


def test_next_run_resumes_interrupted_day_with_same_replies(spark, tmp_path):
    def unreachable_model(request):
        raise ConnectionError

    wrong_area_row = apartment(
        1, 0, "b", square=0.5, m2_price=100_000, description="50 m2"
    )
    rows = [wrong_area_row, apartment(2, 0, "a"), apartment(3, 1, "a")]
    data_dir = add_rows(tmp_path / "data", apartment_listings=rows)
    run_job = partial(run_daily, spark, APARTMENTS, data_dir, tmp_path)
    for table_name in (APARTMENTS.dimension_table, APARTMENTS.price_table):
        with pytest.raises(InterruptedError, match=table_name):
            run_job([day(0)], caller=ModelCaller(unreachable_model), after_write=stop)

    summary = run_job([day(1)], caller=ModelCaller(offline_model)).summary
    assert summary.merged_days == [day(0), day(1)]
    assert set(
        to_sorted_rows(summary.read().select("object_count", "effective_from"))
    ) == {(1.0, at(0))}


def test_delists_on_all_invalid_snapshot_but_not_on_missing_snapshot(spark, tmp_path):
    rows = [apartment(1, 0, "a"), apartment(2, 2, "a", square=0)]
    data_dir = add_rows(tmp_path / "data", apartment_listings=rows, model_replies=[])
    tables = run_daily(spark, APARTMENTS, data_dir, tmp_path, [day(0), day(1), day(2)])
    assert tables.dimension.read().isEmpty()
    assert set(to_sorted_rows(tables.prices.read())) == {
        ("a", 1_000.0, 0.0, at(0), at(2), False),
        ("a", None, 0.0, at(2), None, True),
    }
    assert to_sorted_rows(tables.summary.current().filter("slug = 'market'")) == [
        ("market", 0.0, -100.0, None, 0.0, None, 0.0, at(2), None, True)
    ]


def test_live_model_corrects_flagged_listings_within_budget(spark, tmp_path):
    wrong_area = {"square": 0.5, "m2_price": 100_000, "description": "Площадь 50 м²."}
    rows = [
        apartment(1, 0, "asked", **wrong_area),
        apartment(2, 0, "skipped", **wrong_area),
    ]
    data_dir = add_rows(
        tmp_path / "data", apartment_listings=[*rows, apartment(3, 0, "plain")]
    )
    caller = ModelCaller(offline_model, budget=1)
    dimension_df = run_daily(
        spark, APARTMENTS, data_dir, tmp_path, caller=caller
    ).dimension.read()
    audit_df = dimension_df.select(
        "slug", "square", "square_original", "square_corrected_by_llm"
    )
    assert to_sorted_rows(audit_df) == [
        ("asked", 50, 0.5, True),
        ("plain", 50, 50.0, False),
    ]


def test_rejects_concurrent_runs_of_same_kind(spark, odd_dir, tmp_path):
    with exclusive_run(spark, f"{tmp_path}/leases/plots"), pytest.raises(
        AlreadyRunningError
    ):
        run_daily(spark, PLOTS, odd_dir, tmp_path)


def test_catalog_is_updated_only_for_successful_kinds(spark, tmp_path):
    rows = [plot(1, 0, "a"), plot(2, 1, "a", price=60_000)]
    data_dir = add_rows(tmp_path / "data", plot_listings=rows, model_replies=[])
    with pytest.raises(AnalysisException, match="apartment_listings"):
        run_workflow(spark, data_dir, tmp_path, [day(0)], database="half")
    assert not spark.catalog.tableExists("half.realty_dim")
    assert to_sorted_rows(spark.sql("SELECT are_price FROM half.plots_price_fact")) == [
        (5_000.0,)
    ]

    run_workflow(spark, data_dir, tmp_path, kinds=[PLOTS], database="half")
    changes_df = spark.sql(
        "SELECT is_current, are_price_change FROM half.plots_price_fact"
    )
    assert to_sorted_rows(changes_df) == [(False, 0.0), (True, 20.0)]


def test_price_bounds_are_configurable(spark, tmp_path):
    rows = [
        apartment(1, 0, "dear", price=200_000, m2_price=4_000),
        apartment(2, 0, "cheap"),
    ]
    data_dir = add_rows(tmp_path / "data", apartment_listings=rows, model_replies=[])
    high_price_kind = replace(APARTMENTS, credible_prices=(2_000, 9_000))
    tables = run_daily(spark, high_price_kind, data_dir, tmp_path)
    assert to_sorted_rows(tables.dimension.read().select("slug")) == [("dear",)]


def test_imported_history_is_preserved_across_runs_and_reprocessing(spark, tmp_path):
    stored_versions = [version("a", 900.0, at(3)), version("b", 800.0, at(3))]
    rows = [apartment(1, 0, "a"), apartment(2, 4, "a")]
    data_dir = add_rows(
        tmp_path / "data",
        apartment_listings=rows,
        stored_apartment_prices=stored_versions,
    )
    history_df = read_table(
        spark, add_rows(data_dir, model_replies=[]), "stored_apartment_prices"
    )
    DailyTables(spark, tmp_path, APARTMENTS).prices.adopt(history_df)
    for redo in (False, True):
        with pytest.raises(ValueError, match=f"Cannot run {day(0)}"):
            run_daily(spark, APARTMENTS, data_dir, tmp_path, [day(0)], redo=redo)
        prices_df = run_daily(
            spark, APARTMENTS, data_dir, tmp_path, redo=redo
        ).prices.read()
        assert set(
            to_sorted_rows(prices_df.drop("sqm_price_change", "is_current"))
        ) == {
            ("a", 900.0, at(3), at(4)),
            ("a", 1_000.0, at(4), None),
            ("b", 800.0, at(3), at(4)),
            ("b", None, at(4), None),
        }


def test_reprocessing_calls_model_again_when_description_changes(spark, tmp_path):
    for row_id, area in enumerate([50, 80]):
        row = apartment(
            row_id, 0, "a", square=0.5, m2_price=100_000, description=f"{area} m2"
        )
        data_dir = add_rows(tmp_path / "data", apartment_listings=[row])
        caller = ModelCaller(offline_model)
        tables = run_daily(
            spark, APARTMENTS, data_dir, tmp_path, caller=caller, redo=True
        )
        assert to_sorted_rows(tables.dimension.read().select("square")) == [(area,)]


def test_long_backfill_writes_one_file_per_day(spark, tmp_path, tight_limits):
    days = range(RUNS_PER_PASS + 3)
    rows = [
        plot(40 * d + n, d, f"plot-{n}", 50_000 + d) for d in days for n in range(40)
    ]
    data_dir = add_rows(tmp_path / "data", plot_listings=rows, model_replies=[])
    prices_df = run_daily(spark, PLOTS, data_dir, tmp_path).prices.read()
    assert (prices_df.count(), len(prices_df.inputFiles())) == (len(rows), len(days))


def test_tables_match_full_recompute_before_and_after_late_data(
    spark, odd_dir, tmp_path
):
    rows = generate_edge_case_rows()
    cutoff = at(DAYS[-1], 2)
    listings = [row for row in rows["apartment_listings"] if row["landed_at"] < cutoff]
    replies = [row for row in rows["model_replies"] if row["replied_at"] < cutoff]
    on_time_dir = add_rows(tmp_path, apartment_listings=listings, model_replies=replies)
    scd_columns = "slug, effective_from, effective_to, is_current"
    query = f"""
        SELECT 'realty_price_fact', {scd_columns}, sqm_price, sqm_price_change, NULL, NULL
        FROM ({plain_sql("apartments_daily_run")})
        UNION ALL
        SELECT 'market_summary', {scd_columns}, total_price, total_price_change, total_square,
            object_count
        FROM ({plain_sql("apartments_market_history")})
        UNION ALL
        SELECT 'realty_dim', slug, updated_at, NULL, NULL, price_original, NULL, square, NULL
        FROM ({plain_sql("apartments_dimension")})"""
    stages = {"before": run_sql(query, on_time_dir), "after": run_sql(query, odd_dir)}
    expected = [
        (stage, *row)
        for stage, table in stages.items()
        for row in to_sorted_rows(table)
    ]
    assert_same_rows(redo_late_day(spark, odd_dir), expected)
