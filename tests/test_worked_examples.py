"""Test reports on small synthetic inputs against hand-calculated results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from marketlake.registry import all_jobs
from marketlake.sources.tables import SCHEMAS
from tests.builders import add_rows, apartment, at, day, plot, reply, version
from tests.compare import assert_same_rows

A = "apartments"
EXAMPLES = {}


def example(builder):
    """Register a function, named after its job, that returns the input tables and expected rows."""
    EXAMPLES[builder.__name__] = builder
    return builder


def apartment_inputs(*rows):
    return {"apartment_listings": rows}


def stored_price_inputs(*rows):
    return {"stored_apartment_prices": rows}


def build_priced_apartments(prices, **overrides):
    return [
        apartment(n, 0, f"s{n}", m2_price=price, **overrides)
        for n, price in enumerate(prices)
    ]


@example
def field_completeness():
    typical = apartment(1, 0, "a", year=1990, kitchen_square={"double": 8.5, "int": 8})
    sparse = apartment(
        2, 0, None, None, 50.5, district="", description="\xa0", kitchen_square={}
    )
    field_counts = {
        "slug": (1, 0, None, None),
        "district": (0, 1, None, None),
        "micro_district": (0, 0, None, None),
        "description": (0, 1, None, None),
        "rooms": (0, None, None, None),
        "year": (1, None, None, None),
        "toilet": (2, None, None, None),
        "square": (0, None, 1, 1),
        "kitchen_square": (1, None, 1, 0),
        "ceiling_height": (2, None, 0, 0),
        "price": (1, None, 0, 1),
    }
    return apartment_inputs(typical, typical, sparse), [
        (day(0), name, 2, *counts) for name, counts in field_counts.items()
    ]


@example
def duplicate_conflicts():
    rows = [apartment(1, 0, "repeat")] * 2 + [
        apartment(n, 0, "same", None) for n in (2, 3)
    ]
    rows += [apartment(4, 0, "evicted", 60_000), apartment(5, 0, "evicted", square=0)]
    rows += [apartment(6, 0, "null"), apartment(7, 0, "null", None)]
    return apartment_inputs(*rows), [
        (day(0), "same", 2, 3, None, None, False, False),
        (day(0), "evicted", 2, 5, 50_000.0, 60_000.0, True, True),
        (day(0), "null", 2, 7, 50_000.0, 50_000.0, True, False),
    ]


@example
def daily_run_funnel():
    anomalous = {"square": 0.5, "m2_price": 5_001}
    rows = [apartment(1, 0, "plain", m2_price=5_000)] * 2 + [apartment(2, 0, None)]
    rows += [
        apartment(3, 0, "invalid", square=0),
        apartment(4, 0, "mute", description=" ", **anomalous),
    ]
    rows += [
        apartment(5, 0, "fixed", **anomalous),
        apartment(6, 0, "unanswered", **anomalous),
    ]
    replies = [
        reply(n, 0, slug, '{"actual_square_m2": 50}')
        for n, slug in enumerate(["fixed", "mute"])
    ]
    return apartment_inputs(*rows) | {
        "model_replies": replies,
        "plot_listings": [plot(1, 1, None)],
    }, [
        (A, day(0), 7, 5, 4, 3, 2, 1, 2),
        ("plots", day(1), 1, 0, 0, 0, 0, 0, 0),
    ]


@example
def snapshot_volume_check():
    snapshots = {0: "abcde", 2: "abcdx", 3: "abcyz", 4: [None]}
    rows = [
        apartment(10 * d + n, d, slug)
        for d in snapshots
        for n, slug in enumerate(snapshots[d])
    ]
    return apartment_inputs(*rows), [
        (A, day(0), 5, None, None, "ok"),
        (A, day(1), 0, 5, 0, "missing"),
        (A, day(2), 5, 5, 4, "ok"),
        (A, day(3), 5, 5, 3, "partial"),
        (A, day(4), 0, 5, 0, "partial"),
    ]


@example
def quarantine_listings():
    cases = [
        (plot(1, 0, None, are_price=0), "no_slug"),
        (plot(2, 0, "a"), "superseded"),
        (plot(3, 0, "a", land_square=0, are_price=None), "bad_unit_price"),
        (plot(4, 0, "b", land_square=0, micro_district=None), "bad_area"),
        (plot(5, 0, "c", micro_district=None, document=None), "no_micro_district"),
        (plot(6, 0, "d", document=[6, None]), "no_purpose"),
        (plot(7, 0, "e", document=[6, 7]), "no_purpose"),
    ]
    rows = [row for row, _ in cases] * 2 + [plot(8, 0, "f", micro_district="")]
    expected = [
        ("plots", row["row_id"], day(0), row["slug"], reason) for row, reason in cases
    ]
    return {"plot_listings": rows}, expected


@example
def daily_inventory():
    rows = [
        version("a", 100.0, at(0, 12), at(1, 12)),
        version("b", 400.0, at(0), at(2)),
    ]
    rows += [version("b", None, at(1), at(2)), version("c", None, at(1), at(2))]
    rows += [version("c", -50.0, at(1), at(2)), version("d", 700.0, at(3, 13))]
    return stored_price_inputs(*rows, *rows), [
        (day(0), 2, 0, 250.0, 100.0),
        (day(1), 1, 1, -50.0, -50.0),
        (day(2), 0, 0, None, None),
        (day(3), 0, 0, None, None),
    ]


@example
def time_on_market():
    intervals = {
        "old": (0, 5),
        "a": (1, 3),
        "b": (2, 4),
        "c": (1, None),
        "d": (6, None),
        "e": (6, 2),
    }
    rows = [
        version(slug, 1.0, at(start), end and at(end))
        for slug, (start, end) in intervals.items()
    ]
    return stored_price_inputs(*rows, version("a", None, at(9))), [
        (A, 0, 5, 1, 1, 0.8),
        (A, 2, 3, 2, 0, 0.8 / 3),
        (A, 5, 1, 0, 1, 0.8 / 3),
    ]


@example
def market_trend():
    rows = [
        apartment(1, 0, "a"),
        apartment(2, 0, "b", 300_000, 150),
        apartment(3, 0, "c", 15_000),
    ]
    return apartment_inputs(
        *rows, apartment(4, 6, "a"), apartment(5, 7, "a", 35_000)
    ), [
        ("Hill", day(0), 2, 1_750.0, 1_750.0, 1, None),
        ("Hill", day(6), 1, 1_000.0, 1_600.0, 2, None),
        ("Hill", day(7), 1, 700.0, 850.0, 2, 0.4),
    ]


@example
def matched_price_index():
    rows = [apartment(1, 0, "a"), apartment(2, 0, "b"), apartment(3, 4, "a", 72_000)]
    rows += [
        apartment(4, 4, "b"),
        apartment(5, 5, "a", 36_000),
        apartment(6, 5, "b", district="S"),
    ]
    return apartment_inputs(*rows), [
        ("North", day(0), 0, 1.0, 100.0),
        ("North", day(4), 2, 1.2, 120.0),
        ("North", day(5), 1, 0.5, 60.0),
        *[("S", day(d), 0, 1.0, 100.0) for d in (0, 4, 5)],
    ]


@example
def market_change_breakdown():
    rows = [apartment(n, 0, slug, 100) for n, slug in enumerate("abcd")]
    rows += [
        apartment(5, 3, "a", 130),
        apartment(6, 3, "b", 90),
        apartment(7, 3, "c", 0),
    ]
    return apartment_inputs(*rows, apartment(8, 3, "d", 70, micro_district="hill")), [
        (day(3), "Hill", 0, 2, 400.0, 0.0, 200.0, 30.0, 10.0, 220.0),
        (day(3), "hill", 1, 0, 0.0, 70.0, 0.0, 0.0, 0.0, 70.0),
    ]


@example
def price_quantile_cube():
    return apartment_inputs(
        *build_priced_apartments([10, 20, 20, 40, 0]),
        apartment(9, 0, "x", m2_price=50, rooms=None),
    ), [
        (day(0), "district_rooms", "North", 2, 4, 10, 20, 20),
        (day(0), "district_rooms", "North", None, 1, 50, 50, 50),
        (day(0), "district", "North", None, 5, 20, 20, 40),
        (day(0), "rooms", None, 2, 4, 10, 20, 20),
        (day(0), "rooms", None, None, 1, 50, 50, 50),
        (day(0), "all", None, None, 5, 20, 20, 40),
    ]


@example
def price_map_grid():
    points = [
        (-0.001, 400),
        (-0.01, 600),
        (0.005, 1_100),
        (0.0099999999, 2_000),
        (0, 900),
        (1, 300),
    ]
    rows = [
        apartment(n, 0, f"s{n}", m2_price=price, longitude=longitude, latitude=0)
        for n, (longitude, price) in enumerate(points)
    ]
    return apartment_inputs(*rows), [
        (day(0), -1, 0, 2, 400, 3, 700.0),
        (day(0), 0, 0, 1, 1_100, 4, 1_025.0),
        (day(0), 1, 0, 1, 2_000, 2, 1_550.0),
    ]


@example
def price_cut_leaders():
    rows = [version(slug, 200.0, at(0), at(1)) for slug in ("a", "B", "gone")]
    rows += [version("a", price, at(1), change=-1.0) for price in (100.0, 150.0)]
    rows += [
        version("B", 100.0, at(1)),
        version("gone", None, at(1)),
        version("flat", 9.0, at(1)),
    ]
    return stored_price_inputs(*rows), [
        (1, "B", 200.0, 100.0, 50.0, 0),
        (2, "a", 200.0, 100.0, 50.0, 1),
    ]


@example
def correction_impact():
    cases = [
        (0.5, '{"actual_square_m2": 50, "confidence": "high"}'),
        (50, '{"actual_price_usd": 15000, "confidence": "high"}'),
        (0.5, '{"actual_square_m2": 1, "actual_price_usd": 2500}'),
        (0.5, '{"confidence": "low"}'),
    ]
    rows = [
        apartment(n, 0, f"s{n}", square=area, m2_price=9)
        for n, (area, _) in enumerate(cases)
    ]
    replies = [reply(n, 0, f"s{n}", text) for n, (_, text) in enumerate(cases)]
    expected = [("high", 2, 1, 1, 1, 1, 0), (None, 1, 1, 1, 0, 0, 1)]
    return apartment_inputs(*rows) | {"model_replies": replies}, expected


@example
def reusable_replies():
    descriptions = ["x" * 3_000, "x" * 3_001, "other", "x" * 3_002]
    rows = [
        apartment(d, d, "a", None, description=text)
        for d, text in enumerate(descriptions)
    ]
    calls = [
        (0, None),
        (1, "first"),
        (1, "second"),
        (1, None),
        (2, "third"),
        (3, None),
        (4, "x"),
    ]
    replies = [reply(n, d, "a", text) for n, (d, text) in enumerate(calls)]
    expected = [
        *[("a", day(d), None, None) for d in range(3)],
        ("a", day(3), day(1), 2),
    ]
    return apartment_inputs(*rows) | {"model_replies": replies}, expected


@example
def audit_price_history():
    rows = [version("sound", 5.0, at(0), at(1)), version("sound", None, at(1))]
    rows += [version("a", 5.0, at(0))] * 3 + [
        version("a", 0.0, at(2), at(2), current=True)
    ]
    problems = [
        "repeated",
        "several_current",
        "flag_mismatch",
        "inverted",
        "overlap",
        "bad_price",
    ]
    return stored_price_inputs(*rows), [
        (A, "a", *violation) for violation in zip(problems, [2, 2, 1, 1, 1, 1])
    ]


@example
def prices_as_of():
    start, before, after = (
        datetime(2025, *month_day, tzinfo=UTC)
        for month_day in ((1, 1), (1, 15), (2, 15))
    )
    rows = [version("a", 100.0, before, after)]
    rows += [version("a", 150.0, after), version("a", None, after)]
    rows += [
        version("b", 80.0, start),
        version("b", None, after),
        version("zero", 0.0, start),
    ]
    return stored_price_inputs(*rows, version("ended", 5.0, start, before)), [
        (A, "a", 100.0, 150.0, 50.0),
        (A, "b", 80.0, None, None),
        (A, "zero", 0.0, 0.0, None),
    ]


@example
def snapshot_change_feed():
    snapshots = {
        0: {"a": 100, "b": 0, "n": None},
        3: {"a": 110, "n": None},
        4: {"b": 5, "c": 7, "n": 1},
    }
    listings = [
        (d, slug, price) for d in snapshots for slug, price in snapshots[d].items()
    ]
    return apartment_inputs(
        *[apartment(n, *listing) for n, listing in enumerate(listings)]
    ), [
        (day(3), "a", "edited", 100.0, 110.0, 50.0, 50.0, 10.0),
        (day(3), "b", "delisted", 0.0, None, 50.0, None, 0.0),
        (day(4), "a", "delisted", 110.0, None, 50.0, None, 0.0),
        (day(4), "b", "returned", None, 5.0, None, 50.0, 0.0),
        (day(4), "c", "new", None, 7.0, None, 50.0, 0.0),
        (day(4), "n", "edited", None, 1.0, 50.0, 50.0, 0.0),
    ]


# Log2 deviations from the median of 200: -1, -1, -1, 0, 0, 1, 3, 4, 5. The median absolute deviation (MAD) is 1.
DOUBLING_PRICES = [100, 100, 100, 200, 200, 400, 1_600, 3_200, 6_400]


@example
def anomaly_threshold_sweep():
    flagged = {2.0: 3, 2.5: 3, 3.0: 2, 4.0: 1, 5.0: 1}
    expected = [
        (day(0), k, 8, 9, count, count - 1, count) for k, count in flagged.items()
    ]
    return apartment_inputs(*build_priced_apartments(DOUBLING_PRICES)), expected + [
        (day(0), k, 30, 9, 1, 0, 1) for k in flagged
    ]


@example
def plot_anomaly_baselines():
    rows = [
        plot(n, 0, f"s{n}", are_price=price) for n, price in enumerate(DOUBLING_PRICES)
    ]
    rows += [
        plot(20, 0, "farm", are_price=1, document=[7]),
        plot(21, 0, "x", district=None),
    ]
    return {"plot_listings": rows}, [
        (day(0), "North", "construction", 9, math.log(200), math.log(2), 1_600.0),
        (day(0), "North", "sown", 1, 0.0, 0.0, None),
    ]


@example
def iterative_outlier_trimming():
    # For log2(price / 100), median and MAD are 2 and 1 with all rows, then 1 and 1 without the last two.
    prices = [100 << exponent for exponent in (0, 0, 1, 1, 1, 2, 2, 2, 5, 20, 20)]
    removed = [(8, 2), (9, 1), (10, 1)]
    return apartment_inputs(*build_priced_apartments(prices)), [
        (day(0), f"s{n}", prices[n], iteration) for n, iteration in removed
    ]


@example
def bargain_backtest():
    rows = [
        version(slug, 100.0, at(0), at(14, 12))
        for slug in ("a", "B", "c", "unpredicted")
    ]
    rows += [version("a", 90.0, at(14, 12)), version("c", 120.0, at(9))]
    predictions = [
        version(slug, price, at(-9)) for slug, price in zip("aBc", (200.0, 200.0, 50.0))
    ]
    return stored_price_inputs(*rows) | {
        "predicted_prices": [*predictions, version("c", math.nan, at(0))]
    }, [
        (day(0), 1, 1, 0.5, 1, 0, 0),
        (day(0), 4, 1, 0.5, 0, 1, 0),
        (day(0), 7, 1, 2.0, 0, 0, 1),
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield futures keyed by example name. Examples run four at a time, as each uses few cores."""
    jobs = all_jobs()
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str):
        tables = dict.fromkeys(SCHEMAS, ()) | EXAMPLES[name]()[0]
        return jobs[name](spark, add_rows(root / name, **tables)).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_example, name) for name in EXAMPLES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name]()[1])
