"""Test generic operators against plain Python references, below and above their size thresholds."""

from collections import defaultdict
from random import Random
from statistics import fmean, median_low

from pyspark.sql import functions as F

from marketlake.functions.times import OPEN_END_MICROS
from marketlake.operators.anomalies import flag_anomalies
from marketlake.operators.components import connected_components
from marketlake.operators.groups import GroupProfile
from marketlake.operators.intervals import IntervalIndex
from marketlake.operators.ranking import with_global_rank
from marketlake.operators.spans import daily_statistics
from tests.compare import assert_same_rows, to_sorted_rows


def test_running_aggregates_carry_across_group_slices(spark, any_limits):
    rng, keys = Random(1), ("hot", "hot", "a", None)
    rows = [(rng.choice(keys), n, rng.randint(-9, 9)) for n in range(300)]
    df = spark.createDataFrame(rows, "key string, place int, amount int")
    profile = GroupProfile.measure(df, ["key"])
    summed_df = profile.sum_before(df, "place", total=F.col("amount"))
    expected, preceding = [], defaultdict(list)
    for key, position, amount in rows:
        expected.append(
            (
                key,
                position,
                amount,
                sum(preceding[key]),
                max(preceding[key], default=None),
            )
        )
        preceding[key].append(amount)
    assert_same_rows(
        profile.max_before(summed_df, "place", peak=F.col("amount")), expected
    )


def test_group_profile_detects_skewed_key(spark):
    df = spark.range(3_000_000).selectExpr("id", "if(id < 1000000, -1, id) AS key")
    assert GroupProfile.probe(df, ["key"]).oversized
    assert not GroupProfile.probe(df, ["id"]).oversized
    profile = GroupProfile.measure(df, ["key"])
    assert profile.oversized and not profile.few


def test_daily_median_is_exact_for_nearly_equal_prices(spark, any_limits):
    rng = Random(0)
    prices = [1_000 + rng.randrange(40) * 1e-9 for _ in range(150)]
    prices += [-5.0, 0.0, 1e300, None] * 9
    spans = [(price, *sorted(rng.choices(range(12), k=2))) for price in prices]
    expected = []
    for day_index in range(12):
        active = [price for price, first, last in spans if first <= day_index <= last]
        non_null = [price for price in active if price is not None]
        expected.append(
            (
                day_index,
                len(non_null),
                active.count(None),
                fmean(non_null),
                median_low(non_null),
            )
        )
    spans_df = spark.createDataFrame(spans, "price double, first_day int, last_day int")
    stats_df = daily_statistics(spans_df)
    assert_same_rows(stats_df, expected)
    assert to_sorted_rows(stats_df.select("day", "median")) == to_sorted_rows(
        row[::4] for row in expected
    )


def test_global_rank_is_consecutive_across_partitions(spark, tight_limits):
    scores = [None if n < 20 else 7 if n < 400 else n * 37 % 500 for n in range(900)]
    df = spark.createDataFrame([(score,) for score in scores], "score int")
    ranked_df = with_global_rank(df, [F.asc_nulls_last("score")], "rank")
    assert ranked_df.rdd.getNumPartitions() > 1
    expected = sorted(scores, key=lambda score: (score is None, score))
    assert [tuple(row) for row in ranked_df.collect()] == list(enumerate(expected, 1))


def test_interval_lookup_prefers_latest_start_then_highest_value(spark, any_limits):
    rng = Random(3)
    intervals = [
        (
            key,
            start,
            rng.choice((start + rng.randint(-2, 20),) * 30 + (OPEN_END_MICROS,)),
            n,
        )
        for n, key in enumerate("a" * 40 + "bb")
        for start in [rng.randint(-60, 60)]
    ]
    probes = [(key, instant) for key in "abc" for instant in range(-70, 90)]
    expected = [
        (key, instant, max(matches)[1])
        for key, instant in probes
        if (
            matches := [
                (start, n)
                for k, start, end, n in intervals
                if k == key and start <= instant < end
            ]
        )
    ]
    intervals_df = spark.createDataFrame(
        intervals, "key string, start long, end long, value int"
    )
    probes_df = spark.createDataFrame(probes, "key string, instant long")
    assert_same_rows(
        IntervalIndex(intervals_df, "key").lookup(probes_df, "instant"), expected
    )


def test_connected_components_of_chain_and_star_across_partitions(spark, tight_limits):
    chain = [(n, n + 1) for n in range(999)]
    star = [(n, 2_999) for n in range(2_000, 2_999)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, (5_000, 5_000)], "a long, b long"
    )
    expected = [
        (min_id + n, min_id, 1_000) for min_id in (0, 2_000) for n in range(1_000)
    ]
    assert_same_rows(connected_components(edges_df), [*expected, (5_000, 5_000, 1)])


def test_group_anomaly_rule_requires_eight_rows_nonzero_spread_and_non_null_key(spark):
    base_prices = [990.0, 995.0, 1_000.0, 1_005.0, 1_010.0, 200.0]
    groups = {
        "eight": [*base_prices, 1_015.0, 3_000.0],
        "seven": [*base_prices, 3_000.0, None],
        "flat": [1_000.0] * 9 + [3_000.0],
        None: [*base_prices, 1_015.0, 3_000.0],
        "bounds": [0.0, 99.0, 100.0, 5_000.0, 5_001.0],
    }
    rows = [(key, price) for key, prices in groups.items() for price in prices]
    df = spark.createDataFrame(rows, "key string, price double")
    assert to_sorted_rows(
        flag_anomalies(df, "price", ["key"], (100, 5_000)).filter("is_anomaly")
    ) == [
        ("bounds", 0.0, True, False, True),
        ("bounds", 5_001.0, True, False, True),
        ("bounds", 99.0, True, False, True),
        ("eight", 3_000.0, False, True, True),
    ]
