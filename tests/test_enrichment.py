"""Tests for LLM enrichment requests and replies. All replies and listings are synthetic."""

import json
import time

import pytest
from pyspark.sql import functions as F

from marketlake.functions.text import has_text, extract_areas_in_ares
from marketlake.kinds import APARTMENTS, PLOTS, union_of_kinds
from marketlake.plans.cleaning.corrections import apply_corrections
from marketlake.plans.cleaning.listings import read_listings
from marketlake.plans.cleaning.replies import parse_model_replies, parse_replies
from marketlake.plans.enrichment.calls import ModelCaller, call_correction_model
from marketlake.plans.enrichment.described_area import (
    described_area_rule,
    extract_described_area,
    plots_corrected_by_text,
)
from marketlake.plans.enrichment.offline_model import offline_model
from marketlake.plans.enrichment.requests import plan_requests
from tests import brute_force
from tests.builders import add_rows, apartment, day, plot, reply
from tests.compare import assert_same_rows, to_sorted_rows

UNPARSED = (False, None, None, None)
PARSED_EMPTY = (True, None, None, None)

REPLIES = {
    '{"actual_square_m2":5e1,"actual_price_usd":0.1,"confidence":" A"}': (
        True,
        50.0,
        0.1,
        " A",
    ),
    '```json\n{"actual_square_m2": 50}\n```': (True, 50.0, None, None),
    '\u2003{"actual_price_usd": 125000000000000000001}\xa0': (
        True,
        None,
        1.25e20,
        None,
    ),
    '[sic] {"confidence": "\\u0432\\n"}': (True, None, None, "в\n"),
    '[{"actual_square_m2": 50}] or so': (True, 50.0, None, None),
    '{"actual_square_m2": 1, "actual_square_m2": 2}': (True, 2.0, None, None),
    '{"actual_square_m2": 1, "actual_square_m2": "2"}': PARSED_EMPTY,
    '{"confidence": {"a": 1, "a": 2}, "actual_square_m2": 3}': (True, 3.0, None, None),
    '{"actual_square_m2": "50", "actual_price_usd": true, "confidence": 1}': PARSED_EMPTY,
    '{"actual_square_m2": [50], "actual_price_usd": {}, "confidence": ["high"]}': PARSED_EMPTY,
    '{"actual_square_m2": 0, "actual_price_usd": -0.0, "confidence": false}': PARSED_EMPTY,
    '{"actual_square_are": 5, "Confidence": "high", "x": {"actual_price_usd": 1}}': PARSED_EMPTY,
    "{}": PARSED_EMPTY,
    '[{"actual_square_m2": 50}]': UNPARSED,
    '"{}"': UNPARSED,
    '{"actual_square_m2": 50},{"actual_square_m2": 60}': UNPARSED,
    '{"actual_square_m2": 50,}': UNPARSED,
    '{"actual_square_m2": NaN}': UNPARSED,
    '{"actual_square_m2": 050}': UNPARSED,
    '{"actual_square_m2": 50}}': UNPARSED,
    "{'actual_square_m2': 50}": UNPARSED,
    "} {": UNPARSED,
    "": UNPARSED,
    None: UNPARSED,
}

ARES_PER_UNIT = {
    **dict.fromkeys("га гектар гектара гектаров ha hectare hectares".split(), 100.0),
    **dict.fromkeys("сотка сотки соток сотых are ares".split(), 1.0),
    **dict.fromkeys("м² м2 кв.м m² m2 sq.m".split(), 0.01),
}
DIGITS = tuple("0123456789")


def scan_areas(text: str) -> list[float]:
    """Scan the text character by character and return the areas it mentions, in ares."""

    def skip_chars(pos, chars):
        while text[pos : pos + 1] in chars:
            pos += 1
        return pos

    areas, resume_pos = [], 0
    for start, char in enumerate(text):
        prev_char = text[start - 1] if start else ""
        if start < resume_pos or char not in DIGITS or prev_char in (*DIGITS, ".", ","):
            continue
        end = skip_chars(start, DIGITS)
        if text[end : end + 1] in (".", ",") and text[end + 1 : end + 2] in DIGITS:
            end = skip_chars(end + 1, DIGITS)
        unit_start = skip_chars(end, (" ", "\xa0"))
        for unit, factor in ARES_PER_UNIT.items():
            unit_end = unit_start + len(unit)
            next_char = text[unit_end : unit_end + 1]
            if (
                text[unit_start:unit_end].lower() == unit
                and not next_char.isalpha()
                and next_char not in DIGITS
            ):
                areas.append(float(text[start:end].replace(",", ".")) * factor)
                resume_pos = unit_end
    return areas


def test_replies_are_parsed_strictly(spark, tmp_path):
    rows = [
        reply(reply_id, 0, f"flat-{reply_id}", text)
        for reply_id, text in enumerate(REPLIES)
    ]
    parsed_df = parse_model_replies(spark, add_rows(tmp_path, model_replies=rows))
    expected = [
        (reply_id, *outcome) for reply_id, outcome in enumerate(REPLIES.values())
    ]
    assert_same_rows(parsed_df.drop("kind", "slug", "snapshot_date"), expected)


def test_only_unicode_whitespace_counts_as_blank(spark):
    cases = {
        None: False,
        "": False,
        " \t\x85\xa0\u2003\u3000": False,
        "\u200b": True,
        " a ": True,
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(df.select("text", has_text("text")).collect()) == cases


def test_extracts_area_mentions(spark):
    cases = {
        "1,5 ГА, по факту 170\xa0 СОТОК": [150.0, 170.0],
        "600м2 600 М² 250 кв.м. 100 SQ.M": [6.0, 6.0, 2.5, 1.0],
        "2 hectares, 3 ares_": [200.0, 3.0],
        "5 м2 га": [0.05],
        "1.2.3 ha ,4 ha 4 hares 5 m22 6\tha 7. ha 8 гаражей ٣ ha 9 квxм": [],
        "x" * 20_000 + "\n7 ha": [700.0],
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(df.select("text", extract_areas_in_ares("text")).collect()) == cases
    assert {text: scan_areas(text) for text in cases} == cases


def test_described_areas_match_brute_force(spark, any_dir):
    expected = {
        (
            row["row_id"],
            row["slug"],
            len(areas),
            min(areas),
            brute_force.value(row["land_square"]),
        )
        for row in brute_force.table(any_dir, "plot_listings")
        if (areas := scan_areas(row["description"] or ""))
    }
    assert_same_rows(extract_described_area(spark, any_dir), expected)


def test_only_flagged_plots_are_corrected_from_description(spark, tmp_path):
    in_hectares = {"land_square": 0.1, "are_price": 500_000}
    rows = [
        plot(1, 0, "rescued", description="0,1 га, по факту 12 соток", **in_hectares),
        plot(2, 0, "still-out", description="20 m2", **in_hectares),
        plot(3, 0, "confirmed", description="10 m2", **in_hectares),
        plot(4, 0, "plausible", description="3 ha"),
    ]
    assert_same_rows(
        plots_corrected_by_text(spark, add_rows(tmp_path, plot_listings=rows)),
        [
            (day(0), "rescued", "construction", 0.1, 10.0, 5_000.0, True),
            (day(0), "still-out", "construction", 0.1, 0.2, 250_000.0, False),
        ],
    )


def test_request_formats_listing_values_without_scientific_notation(spark, tmp_path):
    row = apartment(
        1, 0, "a", price=None, square=0.0004, m2_price=125_000_000, description="5%s"
    )
    listings_df = read_listings(
        spark, add_rows(tmp_path, apartment_listings=[row]), APARTMENTS
    )
    (request,) = plan_requests(listings_df, APARTMENTS).select("request").first()
    assert (
        "area 0.0004 m2, price unknown USD, that is 125000000.0 USD per m2" in request
    )
    assert request.endswith("<advert>5%s</advert>")


@pytest.fixture
def suspects(spark, tmp_path):
    """Return 24 flagged apartments whose descriptions give their row ID as the area."""
    rows = [
        apartment(n, 0, f"flat-{n}", m2_price=9, description=f"{n} m2")
        for n in range(1, 25)
    ]
    data_dir = add_rows(tmp_path / "data", apartment_listings=rows * 2)
    return read_listings(spark, data_dir, APARTMENTS)


def test_reports_skipped_listings_when_over_budget(suspects, caplog):
    requests_df = plan_requests(suspects, APARTMENTS, budget=2)
    assert to_sorted_rows(requests_df.select("slug", "skipped")) == [
        ("flat-1", 22),
        ("flat-2", 22),
    ]
    assert "skips 22 apartments" in caplog.text


def test_failed_call_is_isolated_and_retried_individually(suspects, tmp_path):
    def flaky_model(request):
        if ">7 m2" in request:
            raise TimeoutError("no answer")
        return offline_model(request)

    first_run_df = ModelCaller(flaky_model).ask_about(
        suspects, APARTMENTS, tmp_path / "replies"
    )
    failed_df = first_run_df.filter("reply IS NULL").select("slug", "error")
    assert to_sorted_rows(failed_df) == [("flat-7", "TimeoutError('no answer')")]

    all_replies_df = ModelCaller(offline_model).ask_about(
        suspects, APARTMENTS, tmp_path / "replies"
    )
    assert all_replies_df.count() == 25
    areas = dict(parse_replies(all_replies_df).select("slug", "area").collect())
    assert areas == {f"flat-{n}": n for n in range(1, 25)}


def test_calls_run_concurrently_up_to_limit(suspects, tmp_path):
    def slow_model(request):
        start_time = time.time()
        time.sleep(0.3)
        return json.dumps([start_time, time.time()])

    replies_df = ModelCaller(slow_model, parallel_calls=3).ask_about(
        suspects, APARTMENTS, tmp_path / "out"
    )
    intervals = [json.loads(text) for (text,) in replies_df.select("reply").collect()]
    assert (
        1
        < max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        <= 3
    )


def test_call_concurrency_can_exceed_core_count(spark, suspects, tmp_path):
    def slow_model(request):
        start_time = time.time()
        time.sleep(4)
        return json.dumps([start_time, time.time()])

    caller = ModelCaller(slow_model, parallel_calls=200)
    replies_df = caller.ask_about(suspects, APARTMENTS, tmp_path / "out")
    starts, ends = zip(
        *(json.loads(text) for (text,) in replies_df.select("reply").collect())
    )
    assert len(starts) == 24 and max(starts) < min(ends)


def test_hanging_call_times_out_without_affecting_other_listings(suspects, tmp_path):
    def hanging_model(request):
        time.sleep(3_600 if ">7 m2" in request else 0)
        return "{}"

    caller = ModelCaller(hanging_model, parallel_calls=1, timeout_seconds=1)
    replies_df = caller.ask_about(suspects, APARTMENTS, tmp_path / "replies")
    failed_df = replies_df.filter("reply IS NULL").select("slug", "error")
    assert replies_df.count() == 24
    assert to_sorted_rows(failed_df) == [
        ("flat-7", "TimeoutError('no reply within 1 s')")
    ]


def test_each_reply_matches_its_request(spark, odd_dir):
    replies_df = call_correction_model(
        spark, odd_dir, model=lambda request: request[::-1]
    )
    key_columns = ("kind", "slug", "snapshot_date")
    requests_df = union_of_kinds(
        spark, lambda k: plan_requests(read_listings(spark, odd_dir, k), k)
    )
    expected_df = requests_df.select(*key_columns, F.reverse("request"))
    assert_same_rows(replies_df.select(*key_columns, "reply"), expected_df)


@pytest.mark.parametrize("budget, calls", [(None, 150), (40, 40)])
def test_skips_listings_only_over_budget_and_does_not_truncate_text(
    spark, tmp_path, budget, calls
):
    text = "x" * 5_000 + " 7 ares"
    rows = [plot(n, 0, f"plot-{n}", are_price=9, description=text) for n in range(150)]
    data_dir = add_rows(tmp_path, plot_listings=rows, apartment_listings=[])
    replies = call_correction_model(spark, data_dir, budget=budget).collect()
    actual = [
        (json.loads(row.reply)["actual_square_are"], row.skipped) for row in replies
    ]
    assert actual == [(7, 150 - calls)] * calls


@pytest.mark.parametrize(
    "text, dollars",
    [
        ("$50,000.", 50_000),
        ("цена 50 500 $", 50_500),
        ("floor 2 $1.250.000", 1_250_000),
        ("61000$", 61_000),
        ("$50k", None),
        ("$50,000.75", None),
        ("1,5 $", None),
    ],
)
def test_offline_model_parses_full_amount_or_returns_null(text, dollars):
    parsed_reply = json.loads(
        offline_model(f"actual_square_are <advert>{text}</advert>")
    )
    assert parsed_reply["actual_price_usd"] == dollars


def test_correction_rule_is_not_evaluated_on_unflagged_descriptions(spark, tmp_path):
    rows = [
        plot(1, 0, "flagged", are_price=9, description="7 ares"),
        plot(2, 0, "plausible"),
    ]
    plots_df = read_listings(spark, add_rows(tmp_path, plot_listings=rows * 2), PLOTS)
    rule = F.when(
        F.assert_true(F.col("description") == "7 ares").isNull(), described_area_rule()
    )
    areas_df = apply_corrections(plots_df, rule, PLOTS).select("slug", "land_square")
    assert to_sorted_rows(areas_df) == [("flagged", 7.0), ("plausible", 10.0)]
