"""End-to-end CLI tests, from input directory to printed or saved output."""

import gzip

import pytest

from marketlake.cli import main
from marketlake.kinds import PLOTS
from marketlake.plans.ingest.landing import read_landed
from marketlake.sources.versioned import VersionedTable
from marketlake.upkeep import RESPONSE_DAYS_PER_BATCH, UPDATES
from tests.builders import add_rows, apartment, at, day, plot, response, version
from tests.compare import assert_matches_sql, to_sorted_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, *extra_args: str) -> str:
        main([*command.split(), *extra_args], spark)
        return capsys.readouterr().out

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_list_prints_description_for_every_job(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list").splitlines())
    assert {
        "daily_workflow",
        "stream_price_history",
        "market_segments",
    } <= descriptions.keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_runs_job_by_name_and_saves_output(spark, run, odd_dir, tmp_path):
    run(f"run market_trend --data {odd_dir} --save {tmp_path}/trend")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/trend"), "market_trend", odd_dir)


def test_writes_queries_and_ranks_daily_tables(spark, run, tmp_path):
    wrong_area_row = apartment(2, 0, "flat-b", 30_000, 0.5, 60_000, description="50 m2")
    data_dir = add_rows(
        tmp_path / "data",
        apartment_listings=[apartment(1, 0, "flat-a"), wrong_area_row],
        plot_listings=[plot(1, 0, "field")],
        predicted_prices=[
            version(slug, 1_200.0, at(-1)) for slug in ("flat-a", "flat-b")
        ],
    )
    tables_arg = f"--tables {tmp_path}/tables"
    model = "marketlake.plans.enrichment.offline_model:offline_model"
    run(
        f"daily --data {data_dir} {tables_arg} --database written --day {day(0)} --model {model}"
    )

    assert "field" in run(f"preview plots_dim {tables_arg} --database previewed")
    total_query = "SELECT total_price FROM market_summary WHERE slug = 'market'"
    assert "80000.0" in run(f"sql {tables_arg} --database queried", total_query)
    assert "1200.0" in run(
        f"lookup flat-a --data {add_rows(data_dir, stored_apartment_prices=[])}"
    )
    run(f"bargains --data {data_dir} {tables_arg} --save {tmp_path}/ranked")
    ranked_df = spark.read.parquet(f"{tmp_path}/ranked").select(
        "rank", "slug", "fact_sqm_price"
    )
    assert to_sorted_rows(ranked_df) == [(1, "flat-b", 600.0), (2, "flat-a", 1_000.0)]


def test_daily_job_extends_imported_history(spark, run, tmp_path):
    stored_versions = [version("field", 4_000.0, at(-9))]
    data_dir = add_rows(
        tmp_path / "data",
        stored_apartment_prices=[],
        stored_plot_prices=stored_versions,
    )
    add_rows(data_dir, plot_listings=[plot(1, 0, "field")], model_replies=[])
    run(f"adopt --data {data_dir} --tables {tmp_path}")
    run(f"daily --data {data_dir} --tables {tmp_path} --kind plots --database adopted")
    assert to_sorted_rows(spark.table("adopted.plots_price_fact")) == [
        ("field", 4_000.0, 0.0, at(-9), at(0), False),
        ("field", 5_000.0, 25.0, at(0), None, True),
    ]


def test_ingests_archive_of_dated_files(spark, run, tmp_path):
    archive = tmp_path / "archive"
    (archive / "older").mkdir(parents=True)
    (archive / "older" / "plots-25022025.json.gz").write_bytes(
        gzip.compress(b'[{"slug": "a"}]')
    )
    (archive / "plots-26022025.json").write_text(
        '{"list": [\n{"slug": "b"},\n{"slug": "c"}]}'
    )
    (archive / "notes.json").write_text('[{"slug": "no snapshot"}]')
    assert "plots-26022025" in run(f"land {archive} --tables {tmp_path}")
    landed_df = read_landed(spark, tmp_path / "landing", PLOTS).select(
        "snapshot_date", "slug"
    )
    assert to_sorted_rows(landed_df) == [(day(0), "a"), (day(1), "b"), (day(1), "c")]
    max_slug_query = "SELECT max(listing:slug::string) || '!' FROM plots_26022025_json"
    assert "c!" in run(f"sql --tables {tmp_path}", max_slug_query)


@pytest.mark.parametrize("table", UPDATES)
def test_update_is_idempotent(spark, run, odd_dir, tmp_path, table):
    def get_row_counts() -> dict:
        file_format = "text" if table == "landing" else "parquet"
        roots = [versions_dir.parent for versions_dir in tmp_path.rglob("versions")]
        return {
            root: VersionedTable(spark, root, None, file_format).read().count()
            for root in roots
        }

    update_command = (
        f"update {table} --data {odd_dir} --tables {tmp_path} --day {day(0)}"
    )
    run(update_command)
    initial_counts = get_row_counts()
    run(update_command)
    assert (
        initial_counts
        and all(initial_counts.values())
        and get_row_counts() == initial_counts
    )


def test_response_backfill_is_ingested_in_batches(spark, run, tmp_path):
    rows = [
        response(n, n, '[{"slug": "a"}]', "plots")
        for n in range(RESPONSE_DAYS_PER_BATCH + 1)
    ]
    data_dir = add_rows(tmp_path / "data", search_responses=rows)
    run(f"update landing --data {data_dir} --tables {tmp_path} --database portions")
    assert VersionedTable(spark, tmp_path / "landing").version == 2
    assert read_landed(spark, tmp_path / "landing", PLOTS).count() == len(rows)


def test_stream_processes_available_data_and_stops(spark, run, odd_dir, tmp_path):
    run(
        f"stream market_totals --data {odd_dir} --tables {tmp_path} --save {tmp_path}/saved/now"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/saved/now"), "stream_market_totals", odd_dir
    )
    assert "River" in run(f"files {tmp_path}/saved")


def test_detects_and_merges_late_arriving_rows(spark, run, tmp_path):
    data_dir = add_rows(
        tmp_path / "data", plot_listings=[plot(1, 0, "field")], model_replies=[]
    )
    common_args = f"--data {add_rows(data_dir, apartment_listings=[])} --tables {tmp_path} --database mended"
    run(f"daily {common_args} --kind plots")
    add_rows(
        data_dir, plot_listings=[plot(2, 0, "field", price=70_000, landed_at=at(3))]
    )
    run(f"mend {common_args} --since {day(1)}")
    assert to_sorted_rows(
        spark.table("mended.plots_price_fact").select("are_price")
    ) == [(7_000.0,)]
