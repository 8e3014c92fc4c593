"""Tests for market reports against brute-force results, worked examples or error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from marketlake.operators import additive
from marketlake.operators.groups import GroupProfile
from marketlake.plain_sql import plain_sql
from marketlake.plans.market.backtest import bargain_backtest
from marketlake.plans.market.comparables import nearest_comparables
from marketlake.plans.market.distinct_listings import approx_distinct_listings
from marketlake.plans.market.prediction_error import prediction_error_by_month
from marketlake.plans.market.price_effects import location_price_effects
from marketlake.plans.market.price_levels import approx_rolling_quantiles
from marketlake.plans.market.same_home import same_home_clusters
from marketlake.plans.quality.anomaly_tuning import approx_anomaly_baselines
from tests.brute_force import (
    get_latest_daily_rows,
    has_valid_coordinates,
    is_plausible_unit_price,
    get_latest_rows,
    table,
    get_usd_entry,
    value,
)
from tests.builders import add_rows, apartment, at, day, version
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows, run_sql


def apartments(data_dir) -> list[dict]:
    rows = table(data_dir, "apartment_listings")
    return [row | {"m2_price": get_usd_entry(row).get("m2_price")} for row in rows]


def haversine_metres(origin: dict, target: dict) -> float:
    delta_lat = math.radians(target["latitude"] - origin["latitude"])
    delta_lon = math.radians(target["longitude"] - origin["longitude"])
    cos_product = math.cos(math.radians(origin["latitude"])) * math.cos(
        math.radians(target["latitude"])
    )
    half_chord = math.hypot(
        math.sin(delta_lat / 2), cos_product**0.5 * math.sin(delta_lon / 2)
    )
    return 2 * 6_371_000 * math.asin(half_chord)


def brute_force_comparables(data_dir) -> list[tuple]:
    rows = apartments(data_dir)
    latest_date = max(row["snapshot_date"] for row in rows)
    listings = [
        row
        for row in get_latest_daily_rows(
            [row for row in rows if row["snapshot_date"] == latest_date]
        )
        if is_plausible_unit_price(row["m2_price"])
        and row["rooms"] is not None
        and has_valid_coordinates(row)
    ]
    comparables = []
    for row in listings:
        candidates = (
            other
            for other in listings
            if other is not row and other["rooms"] == row["rooms"]
        )
        neighbours = [
            (other["slug"], haversine_metres(row, other), other["m2_price"])
            for other in candidates
        ]
        neighbours = sorted(
            (n for n in neighbours if n[1] <= 1_000),
            key=lambda n: (round(n[1], 3), n[0]),
        )
        comparables += [
            (row["slug"], rank, *other) for rank, other in enumerate(neighbours[:5], 1)
        ]
    return comparables


def test_comparables_match_brute_force(spark, any_dir):
    assert_same_rows(
        nearest_comparables(spark, any_dir), brute_force_comparables(any_dir)
    )


def test_comparables_handle_varying_density_and_coordinate_boundaries(
    spark, tmp_path, any_limits
):
    rng, coordinates = Random(3), [(74.6, 42.8)] * 300
    for centre_lon, centre_lat in (
        (74.6, 42.8),
        (180, 0),
        (0, 0),
        (20, 90),
        (-45, -45),
    ):
        for stddev in (1e-8, 1e-5, 1e-3, 2e-2):
            for _ in range(30):
                lon, lat = rng.gauss(centre_lon, stddev), rng.gauss(centre_lat, stddev)
                coordinates.append(((lon + 180) % 360 - 180, min(lat, 90.0)))
    rows = [
        apartment(n, 0, f"flat-{n}", longitude=lon, latitude=lat, rooms=n % 2)
        for n, (lon, lat) in enumerate(coordinates)
    ]
    input_dir = add_rows(tmp_path, apartment_listings=rows)
    assert_same_rows(
        nearest_comparables(spark, input_dir), brute_force_comparables(input_dir)
    )


def brute_force_home_clusters(data_dir) -> list[tuple]:
    slugs_by_match_key, cluster_by_slug = defaultdict(set), {}
    for row in (row for row in apartments(data_dir) if row["slug"] is not None):
        cluster_by_slug[row["slug"]] = row["slug"]
        floor_and_area = (row["floor"], value(row["square"]))
        coordinates = (row["longitude"], row["latitude"])
        if None not in (*floor_and_area, *coordinates) and coordinates != (0, 0):
            slugs_by_match_key[floor_and_area, coordinates].add(row["slug"])
        if None not in floor_and_area and len(row["description"] or "") >= 100:
            slugs_by_match_key[floor_and_area, row["description"]].add(row["slug"])
    for slugs in slugs_by_match_key.values():
        linked_ids = {cluster_by_slug[slug] for slug in slugs}
        cluster_by_slug |= {
            slug: min(linked_ids)
            for slug, cluster_id in cluster_by_slug.items()
            if cluster_id in linked_ids
        }
    cluster_sizes = Counter(cluster_by_slug.values())
    return [
        (slug, cluster_id, cluster_sizes[cluster_id])
        for slug, cluster_id in cluster_by_slug.items()
    ]


def test_home_clusters_match_brute_force(spark, any_dir):
    assert_same_rows(
        same_home_clusters(spark, any_dir), brute_force_home_clusters(any_dir)
    )


def test_transitive_coordinate_and_description_matches_form_one_cluster(
    spark, tmp_path
):
    rows = [
        apartment(
            n, 0, f"flat-{n:03}", floor=1, longitude=1 + n // 2 / 1e3, latitude=-0.0
        )
        | {"description": f"{(n + 1) // 2:я>100}"}
        for n in range(200)
    ]
    clusters_df = same_home_clusters(spark, add_rows(tmp_path, apartment_listings=rows))
    assert to_sorted_rows(clusters_df) == [
        (row["slug"], "flat-000", 200) for row in rows
    ]


def test_predictions_differing_only_beyond_horizon_are_not_deduplicated(
    spark, tmp_path
):
    asking_rows = [version("a", 1_000.0, at(0), at(2)), version("a", None, at(2))]
    predicted_rows = [version("a", 1_250.0, at(1), end) for end in (at(5), at(5), None)]
    input_dir = add_rows(
        tmp_path, stored_apartment_prices=asking_rows, predicted_prices=predicted_rows
    )
    expected = [(date(2025, 2, 1), 2, 1, 2.0, 25.0, 0.8)]
    assert_same_rows(prediction_error_by_month(spark, input_dir), expected)


def test_expired_near_zero_prediction_does_not_affect_later_overlaps(spark, tmp_path):
    asking_rows = [
        version("a", 1_000.0 + n, at(0, n), at(0, n + 1)) for n in range(300)
    ]
    near_zero_rows = [
        version("a", 1e-12, at(-3), at(-2)),
        version("b", 1e-12, at(-3), at(9)),
    ]
    predicted_rows = [
        *near_zero_rows,
        version("a", 1_100.0, at(-5)),
        version("b", 900.0, at(5)),
    ]
    overlapping_rows = [version("b", 1_000.0 + n, at(-1), at(8)) for n in range(300)]
    input_dir = add_rows(
        tmp_path,
        stored_apartment_prices=asking_rows + overlapping_rows,
        predicted_prices=predicted_rows,
    )
    assert_matches_sql(
        prediction_error_by_month(spark, input_dir),
        "prediction_error_by_month",
        input_dir,
    )


def test_stalled_solver_raises_error(spark, tight_limits, monkeypatch):
    monkeypatch.setattr(additive, "_PATIENCE", 1)
    cells_df = spark.range(5).selectExpr("id", "1 AS weight", "double('NaN') AS mean")
    with pytest.raises(ArithmeticError, match="stalled"):
        additive.fit_additive(cells_df, ["id"])


def test_price_effects_match_least_squares_solution(spark, any_dir):
    assert_same_rows(location_price_effects(spark, any_dir), fit_least_squares(any_dir))


def test_price_effects_with_too_many_levels_for_direct_solve(
    spark, odd_dir, tight_limits
):
    assert_same_rows(location_price_effects(spark, odd_dir), fit_least_squares(odd_dir))


def fit_least_squares(data_dir) -> list[tuple]:
    valid_rows = [
        row
        for row in get_latest_rows(apartments(data_dir))
        if is_plausible_unit_price(row["m2_price"])
    ]
    cells = [
        (row["micro_district"], row["serie"], row["condition"]) for row in valid_rows
    ]
    levels = list({level for cell in cells for level in enumerate(cell)})
    design_matrix = np.array(
        [[cell[n] == level for n, level in levels] for cell in cells], float
    )
    log_prices = np.log([row["m2_price"] for row in valid_rows])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, log_prices)[0]
    cell_masks = {
        cell: np.array([other == cell for other in cells]) for cell in set(cells)
    }
    return [
        (
            *cell,
            int(mask.sum()),
            math.exp(log_prices[mask].mean()),
            math.exp(fitted[mask][0]),
        )
        for cell, mask in cell_masks.items()
    ]


@pytest.fixture(scope="module")
def dense_dir(spark, tmp_path_factory):
    """Write one district with far more listings and prices than any sketch can retain."""
    rng = Random(4)
    rows = [
        apartment(n, n % 2, f"flat-{n // 2}", m2_price=int(rng.lognormvariate(13, 1)))
        for n in range(160_000)
    ]
    return add_rows(tmp_path_factory.mktemp("dense"), apartment_listings=rows)


@pytest.fixture(params=["data_dir", "odd_dir", "dense_dir"])
def sketched_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, sketched_dir):
    exact_query = """
        SELECT ['place_week', 'place', 'week', 'all'][grouping(micro_district, week) + 1],
            micro_district, week, count(DISTINCT snapshot_date), count(DISTINCT slug)
        FROM (SELECT *, date_trunc('week', snapshot_date)::DATE AS week FROM apartment_listings)
        WHERE slug IS NOT NULL AND micro_district IS NOT NULL
        GROUP BY CUBE (micro_district, week)"""
    exact_counts = {
        row[:4]: row[4] for row in to_sorted_rows(run_sql(exact_query, sketched_dir))
    }
    estimates = {
        row[:4]: row[4]
        for row in to_sorted_rows(approx_distinct_listings(spark, sketched_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_rolling_quantile_rank_error_is_within_one_percent(spark, sketched_dir):
    daily_query = f"""
        SELECT district, snapshot_date, list(m2_price) FROM ({plain_sql("daily_apartments")})
        WHERE m2_price > 0 AND district IS NOT NULL GROUP BY ALL"""
    prices = {
        row[:2]: row[2] for row in to_sorted_rows(run_sql(daily_query, sketched_dir))
    }
    results = to_sorted_rows(approx_rolling_quantiles(spark, sketched_dir))
    assert sorted(row[:2] for row in results) == sorted(prices)
    for district, snapshot_date, observations, *quantiles in results:
        window_prices = np.concatenate(
            [prices.get((district, snapshot_date - timedelta(n)), []) for n in range(7)]
        )
        assert observations == len(window_prices) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert estimate in window_prices
            assert (window_prices < estimate).mean() <= probability + 0.01 and (
                window_prices <= estimate
            ).mean() >= probability - 0.01


def test_approximate_baseline_rank_error_is_within_one_in_ten_thousand(
    spark, sketched_dir
):
    def is_approx_median(estimate, values) -> bool:
        median_index = (len(values) - 1) // 2
        tolerance = math.ceil(len(values) / 10_000)
        allowed = np.sort(values)[
            max(median_index - tolerance, 0) : median_index + tolerance + 1
        ]
        return np.abs(allowed - estimate).min() <= 1e-9

    grouped_query = f"""
        SELECT snapshot_date, district, rooms, list(sqm_price)
        FROM ({plain_sql("apartments_normalize")})
        WHERE district IS NOT NULL AND rooms IS NOT NULL GROUP BY ALL"""
    groups = {
        row[:3]: np.log(row[3])
        for row in to_sorted_rows(run_sql(grouped_query, sketched_dir))
    }
    results = to_sorted_rows(approx_anomaly_baselines(spark, sketched_dir))
    assert sorted(row[:3] for row in results) == sorted(groups)
    for *key, listing_count, median, mad, threshold in results:
        log_prices = groups[tuple(key)]
        assert listing_count == len(log_prices)
        assert is_approx_median(median, log_prices) and is_approx_median(
            mad, np.abs(log_prices - median)
        )
        has_threshold = listing_count >= 8 and mad > 0
        assert threshold == (
            pytest.approx(math.exp(median + 3 * mad)) if has_threshold else None
        )


def write_backtest_tables(data_dir, prices, stored_rows=(), predicted_rows=()) -> str:
    """Write tables with two evaluation days and one listing per (asking, predicted) price pair."""
    stored_rows = [*stored_rows, version("newcomer", 1.0, at(15))]
    predicted_rows = list(predicted_rows)
    for n, (asking_price, predicted_price) in enumerate(prices):
        later_price = (None, asking_price / 2, asking_price, asking_price * 2)[n % 4]
        stored_rows += [
            version(f"s{n}", asking_price, at(0), at(14)),
            version(f"s{n}", later_price, at(14)),
        ]
        predicted_rows.append(version(f"s{n}", predicted_price, at(n % 3 - 1)))
    return add_rows(
        data_dir, stored_apartment_prices=stored_rows, predicted_prices=predicted_rows
    )


def test_backtest_ranks_only_listings_near_decile_boundaries(
    spark, tmp_path, monkeypatch
):
    rng = Random(0)
    input_dir = write_backtest_tables(
        tmp_path, [(rng.uniform(800, 1_200), 1e3) for _ in range(5_000)]
    )
    sorted_row_counts = []
    original_sum_before = GroupProfile.sum_before

    def spy_sum_before(groups, rows, order, **values):
        sorted_row_counts.append(rows.count())
        return original_sum_before(groups, rows, order, **values)

    monkeypatch.setattr(GroupProfile, "sum_before", spy_sum_before)
    deciles = bargain_backtest(spark, input_dir).toArrow()
    assert_matches_sql(deciles, "bargain_backtest", input_dir)
    assert 0 < sum(sorted_row_counts) < sum(deciles["listings"].to_pylist()) / 5


def test_backtest_handles_ties_across_deciles_and_invalid_rows(
    spark, tmp_path, any_limits
):
    prices = [(1e3, 1e3)] * 70 + [(1e3 + n / 10, 1e3) for n in range(-20, 20)]
    prices += [(10.0**power, 1.0) for power in range(-24, 24)]
    # Synthetic invalid rows: null slug, null price, null start, a duplicate and an overlap.
    invalid_rows = [
        version(None, 5.0, at(0)),
        version("s1", None, at(1)),
        version("s2", 5.0, None),
    ]
    invalid_rows += [version("s3", 7.0, at(0, 2), at(1))] * 2
    input_dir = write_backtest_tables(tmp_path, prices, invalid_rows, invalid_rows)
    assert_matches_sql(
        bargain_backtest(spark, input_dir), "bargain_backtest", input_dir
    )


def test_backtest_ranks_ratios_outside_double_range(spark, tmp_path):
    prices = [
        (math.nan, 1.0),
        (1e300, 1e-300),
        (1.0, 1.0),
        (1e-300, 1e300),
        (1e12, 1.0),
    ]
    deciles = to_sorted_rows(
        bargain_backtest(spark, write_backtest_tables(tmp_path, prices))
    )
    assert_same_rows(
        [row[1:] for row in deciles if row[0] == day(1)],
        [
            (1, 1, 0.0, 0, 0, 1),
            (3, 1, 1.0, 0, 0, 0),
            (5, 1, 1e12, 1, 0, 0),
            (7, 1, math.inf, 0, 1, 0),
            (9, 1, math.nan, 1, 0, 0),
        ],
    )
