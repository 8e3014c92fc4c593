"""Test physical plan properties that determine performance at scale."""

import re

import pytest

from marketlake.kinds import APARTMENTS
from marketlake.operators import spans
from marketlake.operators.history import apply_runs_despite_damage
from marketlake.operators.snapshots import filter_by_days
from marketlake.plans.cleaning.listings import read_listings
from marketlake.plans.cleaning.normalize import apartments_flag_anomalies, normalize
from marketlake.plans.daily.job import price_spec
from marketlake.plans.history.changes import (
    listing_attribute_history,
    snapshot_change_feed,
)
from marketlake.plans.history.previews import saved_table_previews
from marketlake.plans.history.stored import listing_lookup
from marketlake.plans.ingest import crawl
from marketlake.plans.market.inventory import daily_inventory
from marketlake.plans.market.trends import market_trend
from marketlake.sources.scratch import materialize
from marketlake.sources.tables import read_table
from tests.builders import day


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_date_and_slug_filters_are_pushed_down(spark, data_dir, plan_of):
    normalized_df = normalize(read_listings(spark, data_dir, APARTMENTS), APARTMENTS)
    assert f"EqualTo(snapshot_date,{day(0)})" in plan_of(
        filter_by_days(normalized_df, [day(0)]), "formatted"
    )
    lookup_df = listing_lookup(spark, data_dir, slug="flat-1")
    assert plan_of(lookup_df, "formatted").count("EqualTo(slug,flat-1)") == 2


def test_market_trend_prunes_unused_columns(spark, data_dir, plan_of):
    (schema,) = re.findall(
        "ReadSchema: .*", plan_of(market_trend(spark, data_dir), "formatted")
    )
    assert "micro_district" in schema
    assert not any(
        name in schema for name in ("description", "longitude", "kitchen_square")
    )


@pytest.mark.parametrize("job", [listing_attribute_history, snapshot_change_feed])
def test_change_tracking_uses_one_shuffle_and_no_join(spark, data_dir, plan_of, job):
    plan = plan_of(job(spark, data_dir))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_skewed_slug_is_reduced_before_shuffle(spark, odd_dir, tight_limits, plan_of):
    map_side = plan_of(snapshot_change_feed(spark, odd_dir)).rpartition("Exchange")[2]
    assert re.search("WindowGroupLimit .* Partial", map_side)


def test_small_baseline_table_is_broadcast(spark, data_dir, plan_of):
    plan = plan_of(apartments_flag_anomalies(spark, data_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_baseline_table_is_not_broadcast(spark, odd_dir, tight_limits, plan_of):
    assert "Broadcast" not in plan_of(apartments_flag_anomalies(spark, odd_dir))


def test_open_versions_of_corrupt_key_are_distributed_across_partitions(
    spark, odd_dir, tight_limits, plan_of
):
    current_df = read_table(spark, odd_dir, APARTMENTS.stored_prices_table).where(
        "is_current"
    )
    prices_df = normalize(read_listings(spark, odd_dir, APARTMENTS), APARTMENTS)
    merged_df = apply_runs_despite_damage(
        prices_df, [day(0)], price_spec(APARTMENTS), current_df
    )
    last_shuffle = re.search("Exchange .*", plan_of(merged_df))[0]
    assert "_line" in last_shuffle


def test_previews_avoid_global_sort(spark, data_dir, plan_of):
    plan = plan_of(saved_table_previews(spark, data_dir))
    assert plan.count("TakeOrderedAndProject") == 3 and "rangepartitioning" not in plan


@pytest.fixture
def stored_plans(monkeypatch, plan_of):
    """Capture the plan of each DataFrame a module materializes during a job, plus the final plan."""

    def capture_plans(module, job, *args) -> str:
        plans = []

        def record_and_materialize(df):
            plans.append(plan_of(df))
            return materialize(df)

        monkeypatch.setattr(module, "materialize", record_and_materialize)
        final_plan = plan_of(job(*args))
        return "".join([*plans, final_plan])

    return capture_plans


def test_crawl_uses_no_python_udfs(spark, odd_dir, stored_plans):
    plans = stored_plans(crawl, crawl.crawl_raw_schema, spark, odd_dir)
    assert "Generate" in plans and not re.search("Python|Pandas|Arrow", plans)


def test_inventory_explodes_price_buckets_instead_of_spans(
    spark, odd_dir, stored_plans
):
    plans = stored_plans(spans, daily_inventory, spark, odd_dir)
    assert (
        "explode(sequence(since" in plans and "explode(sequence(first_day" not in plans
    )
