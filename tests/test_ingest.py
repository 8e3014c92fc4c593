"""Tests for raw response ingestion against Python's JSON parser. Malformed bodies are synthetic."""

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlake.functions import strict_json
from marketlake.kinds import APARTMENTS, PLOTS
from marketlake.plain_sql import plain_sql
from marketlake.plans.daily.job import run_daily
from marketlake.plans.ingest.crawl import crawl, crawl_raw_schema
from marketlake.plans.ingest.from_responses import (
    json_to_apartment_history,
    json_to_market_summary,
    json_to_plot_history,
)
from marketlake.plans.ingest.landing import land_snapshots, landing_table, read_landed
from marketlake.plans.ingest.raw_catalog import (
    catalog_raw_snapshots,
    register_snapshots,
)
from marketlake.plans.ingest.responses import read_responses
from marketlake.plans.ingest.typed import (
    ingest_apartment_json,
    ingest_json,
    ingest_plot_json,
)
from marketlake.sources.versioned import VersionedTable
from marketlake.streaming.json_ingest import stream_json_ingest
from tests import brute_force
from tests.brute_force import (
    INVALID_JSON,
    load_responses,
    integer,
    iter_listings,
    number,
    string,
    get_usd_entry,
)
from tests.builders import add_rows, at, choice, day, response
from tests.compare import assert_same_rows, to_sorted_rows, run_sql

EDGE_CASE_BODIES = (
    *(
        "[]",
        " [ ] ",
        "[1,]",
        "[,1]",
        "[1] [2]",
        "[1],[2]",
        "[1]]",
        "[[1]",
        "[1] x",
        "[01]",
        "[+1]",
    ),
    *(
        "[NaN]",
        "[-Infinity]",
        "['a']",
        '["a\nb"]',
        '["\\x"]',
        "[1] // c",
        "\ufeff[1]",
        "[1]\xa0",
    ),
    *(
        '{"list": [1]}{}',
        '{"list": [1]},{"list": [2]}',
        '{"list": [1], "x": NaN}',
        '{"List": []}',
    ),
    *(
        '{"list": "[1]"}',
        '{"list": {"a": 1}}',
        '{"list": 5}',
        '{"list": ""}',
        '{"a":{"list":[]}}',
    ),
    *(
        '{"list": [1], "list": [2]}',
        '{"li\\u0073t": [{"a": 1}, 2, "b"]}',
        "{list: []}",
        '"[1]"',
    ),
    *(
        '["{}", "\\u007b}", {}, "", " ", null, "null", 1.50, 1e2, true, [{}], "a\\"b\\\\"]',
    ),
    *(
        '{"x": "\\"list\\": [9]", "list": [{"a": "{b}", "a": 2}]}',
        "null",
        "",
        " ",
        None,
    ),
    *(
        "[{1.5: 2}]",
        "[{1e5 : 2}]",
        "[1.]",
        "[.5]",
        "[01.5]",
        "[1.5.5]",
        "[1-2.5]",
        "[-0, -0.0e-0]",
    ),
)


def test_list_elements_requires_strict_json(spark):
    bodies_df = spark.createDataFrame(
        [(body,) for body in EDGE_CASE_BODIES], "body string"
    )
    body_col = F.col("body")
    parsed_df = bodies_df.select(
        body_col,
        strict_json.is_json(body_col),
        strict_json.list_elements(body_col, "list"),
    )
    for body, is_json, elements in parsed_df.collect():
        content = brute_force.parse_strict_json(body)
        payload = content.get("list") if isinstance(content, dict) else content
        assert is_json == (content is not INVALID_JSON), body
        actual = (
            None if elements is None else [json.loads(element) for element in elements]
        )
        assert actual == (payload if isinstance(payload, list) else None), body


def expected_typed_rows(data_dir, kind) -> list[dict]:
    rows = []
    for fetch in load_responses(data_dir):
        for position, listing in iter_listings(fetch):
            if fetch["wins"] and fetch["kind"] == kind.name:
                metadata = {
                    "fetch_id": fetch["fetch_id"],
                    "position": position,
                    "day": fetch["day"],
                }
                rows.append(metadata | expected_typed_fields(listing, kind))
    return rows


def expected_typed_fields(listing, kind) -> dict:
    def parse_fields(convert, names):
        return {name: convert(listing.get(name)) for name in names.split()}

    def parse_codes(value):
        return [integer(code) for code in value] if isinstance(value, list) else None

    fields = parse_fields(string, "slug") | parse_fields(number, "longitude latitude")
    fields["price"] = number(get_usd_entry(listing).get("price"))
    fields["unit_price"] = number(get_usd_entry(listing).get(kind.quoted_unit_price))
    if kind is PLOTS:
        text_fields = parse_fields(
            string, "district micro_district land_location description updated_at"
        )
        return (
            fields
            | parse_fields(number, "land_square")
            | parse_fields(parse_codes, "document")
            | text_fields
        )
    fields |= parse_fields(number, "square kitchen_square ceiling_height")
    fields |= parse_fields(integer, "floor floors year toilet serie rooms condition")
    return fields | parse_fields(
        string, "district micro_district description updated_at"
    )


@pytest.mark.parametrize(
    ("job", "kind"), [(ingest_apartment_json, APARTMENTS), (ingest_plot_json, PLOTS)]
)
def test_typed_listings_match_reference_parser(spark, any_dir, job, kind):
    expected = [tuple(row.values()) for row in expected_typed_rows(any_dir, kind)]
    assert_same_rows(job(spark, any_dir), expected)


def test_duplicate_keys_and_lone_surrogates_do_not_affect_other_fields(spark, tmp_path):
    body = """[{"prices": [{"price": 1, "price": 2}, {"price": "3", "price": 4}],
        "description": "cut \\ud83d", "district": {"a": 1, "a": 2}, "slug": "a", "rooms": 2}]"""
    input_dir = add_rows(tmp_path, search_responses=[response(1, 0, body)])
    typed_df = ingest_apartment_json(spark, input_dir).select(
        "price_usd", "district", "slug", "rooms"
    )
    assert to_sorted_rows(typed_df) == [(4.0, None, "a", 2)]


def test_unparseable_bodies_and_non_object_elements_are_quarantined(
    spark, odd_dir, tmp_path
):
    ingest_json(read_responses(spark, odd_dir), PLOTS, tmp_path)
    expected = []
    for fetch in (
        fetch for fetch in load_responses(odd_dir) if fetch["kind"] == PLOTS.name
    ):
        if fetch["elements"] is None:
            problem = "unreadable_body" if fetch["http_status"] == 200 else "bad_status"
            expected.append((fetch["fetch_id"], None, problem))
        for position, element in enumerate(fetch["elements"] or ()):
            if not isinstance(element, dict):
                expected.append((fetch["fetch_id"], position, "not_an_object"))
    quarantined_df = VersionedTable(spark, tmp_path / "set_aside").read()
    assert_same_rows(quarantined_df.select("fetch_id", "position", "problem"), expected)


def test_landing_keeps_elements_of_selected_fetches_and_counts_all_fetches(
    spark, any_dir, tmp_path
):
    counts_by_snapshot = defaultdict(lambda: [0, 0, 0, 0])
    elements = {}
    for fetch in load_responses(any_dir):
        counts = counts_by_snapshot[
            fetch["kind"], fetch["day"], f"{fetch['kind']}-{fetch['day']:%d%m%Y}"
        ]
        counts[0 if fetch["wins"] else 2 if fetch["elements"] is None else 3] += 1
        for position, element in enumerate(fetch["elements"] if fetch["wins"] else ()):
            counts[1] += 1
            elements[fetch["fetch_id"], position] = json.dumps(element)

    report = land_snapshots(read_responses(spark, any_dir), tmp_path)
    assert_same_rows(
        report,
        [(*snapshot, *counts) for snapshot, counts in counts_by_snapshot.items()],
    )
    lines = [
        json.loads(line) for (line,) in landing_table(spark, tmp_path).read().collect()
    ]
    landed = [
        ((line["fetch_id"], line["position"]), json.dumps(line["listing"]))
        for line in lines
    ]
    assert sorted(landed) == sorted(elements.items())
    typed_rows = [tuple(row.values()) for row in expected_typed_rows(any_dir, PLOTS)]
    assert_same_rows(read_landed(spark, tmp_path, PLOTS), typed_rows)


def test_reingesting_a_day_overwrites_only_its_partition(spark, tmp_path, capsys):
    initial_rows = [
        response(offset, offset, f'[{{"slug": "old-{offset}"}}]') for offset in range(4)
    ]
    rerun_rows = [
        response(5, 1, '[{"slug": "new"}]'),
        response(6, 2, "[]"),
        response(7, 3, "<html>"),
    ]
    landing_dir = tmp_path / "landing"
    for name, rows in (("first", initial_rows), ("again", rerun_rows)):
        input_dir = add_rows(tmp_path / name, search_responses=rows)
        land_snapshots(read_responses(spark, input_dir), landing_dir)
    landed_df = read_landed(spark, landing_dir, APARTMENTS).select(
        "snapshot_date", "slug"
    )
    assert to_sorted_rows(landed_df) == [
        (day(0), "old-0"),
        (day(1), "new"),
        (day(3), "old-3"),
    ]
    landed_df.filter(landed_df.snapshot_date == day(3)).explain("formatted")
    assert re.search(f"PartitionFilters: .*{day(3)}", capsys.readouterr().out)


def test_market_summary_from_json(spark, any_dir):
    latest_rows = {
        (row["day"], row["slug"]): row
        for row in expected_typed_rows(any_dir, APARTMENTS)
    }
    totals = defaultdict(lambda: [0.0, 0.0, 0.0])
    for (snapshot_date, slug), row in latest_rows.items():
        measures = (row["unit_price"], row["square"])
        if (
            None in (slug, row["micro_district"], row["price"], *measures)
            or min(measures) <= 0
        ):
            continue
        unit_price = row["price"] / row["square"]
        area = int(row["square"])
        for location in (
            {row["micro_district"], "market"} if 300 < unit_price < 2_500 else ()
        ):
            count, total_price, total_area = totals[snapshot_date, location]
            totals[snapshot_date, location] = [
                count + 1,
                total_price + unit_price * area,
                total_area + area,
            ]
    expected = [(*key, *total) for key, total in totals.items()]
    assert_same_rows(json_to_market_summary(spark, any_dir), expected)


def test_plot_history_from_json_is_corrected_using_description(spark, tmp_path):
    def build_body(price, area):
        prices = [{}, {"price": price, "are_price": price / area}]
        fields = {
            "land_square": area,
            "micro_district": "Hill",
            "description": "Участок 0,1 га",
        }
        return json.dumps(
            {"list": [{"slug": "a", "document": [6], "prices": prices, **fields}]}
        )

    rows = [
        response(1, 0, build_body(50_000, 10), "plots"),
        response(2, 1, build_body(60_000, 0.1), "plots"),
    ]
    assert_same_rows(
        json_to_plot_history(spark, add_rows(tmp_path, search_responses=rows)),
        [
            ("a", 5_000.0, 0.0, at(0), at(1), False),
            ("a", 6_000.0, 20.0, at(1), None, True),
        ],
    )


def test_daily_apartments_job_reads_landed_json(spark, tmp_path):
    common_fields = {
        "prices": [{}, {"price": 90_000, "m2_price": 1_000}],
        "micro_district": "Hill",
    }
    listings = [
        {"slug": "bare", "square": 90.5, **common_fields},
        {
            "slug": "full",
            "square": 90,
            "kitchen_square": 9,
            "ceiling_height": 2.7,
            **common_fields,
        },
    ]
    input_dir = add_rows(
        tmp_path, search_responses=[response(1, 0, json.dumps(listings))]
    )
    add_rows(input_dir, model_replies=[])
    land_snapshots(read_responses(spark, input_dir), f"{input_dir}/landing")
    tables = run_daily(
        spark, APARTMENTS, input_dir, tmp_path, landing_dir=f"{input_dir}/landing"
    )
    imputed_df = tables.dimension.read().select(
        "slug", "kitchen_square", "ceiling_height", "toilet"
    )
    assert to_sorted_rows(imputed_df) == [("bare", 14, 3.0, 2), ("full", 9, 2.7, 2)]


def expected_crawled_schema(data_dir) -> list[tuple]:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "integer",
    }
    dates_by_key = defaultdict(list)

    def visit(fetch, path, value):
        type_name = "null" if value is None else type_names.get(type(value), "fraction")
        dates_by_key[fetch["kind"], path, type_name].append(fetch["day"])
        for child in value if isinstance(value, list) else ():
            visit(fetch, f"{path}[]", child)
        for key, child in value.items() if isinstance(value, dict) else ():
            visit(fetch, f"{path}.{key}", child)

    for fetch in load_responses(data_dir):
        for _, listing in iter_listings(fetch):
            for path, value in listing.items():
                visit(fetch, path, value)
    non_null_paths = [key[:2] for key in dates_by_key if key[2] != "null"]
    return [
        (*key, len(dates), min(dates), max(dates), non_null_paths.count(key[:2]) > 1)
        for key, dates in dates_by_key.items()
    ]


def test_crawl_finds_every_path_and_type(spark, any_dir):
    assert_same_rows(crawl_raw_schema(spark, any_dir), expected_crawled_schema(any_dir))


def test_crawling_overlapping_batches_matches_full_crawl(spark, odd_dir, tmp_path):
    crawl(read_responses(spark, odd_dir, [day(0), day(2)]), tmp_path)
    schema_df = crawl(
        read_responses(spark, odd_dir, [day(1), day(2), day(4)]), tmp_path
    )
    assert_same_rows(schema_df, expected_crawled_schema(odd_dir))


def test_crawl_infers_numeric_types_from_literals_and_handles_deep_nesting(
    spark, tmp_path, caplog
):
    nested_json = '{"a": [' * 9 + "1.0" + "]}" * 9
    numbers = f'[1.0, 1e2, -0, 1e999, {"9" * 19}, -{"9" * 60}, 0.{"1" * 60}]'
    body = f'[{{"n": {numbers}, "{"7" * 30}": "{"8" * 30}", "": {{"": 1}}, "deep": {nested_json}}}]'
    input_dir = add_rows(
        tmp_path, search_responses=[response(1, 0, body), response(2, 0, body[:-1])]
    )
    assert_same_rows(
        crawl_raw_schema(spark, input_dir), expected_crawled_schema(input_dir)
    )
    assert "skips 1 unreadable" in caplog.text


def test_numbers_land_verbatim_and_are_not_coerced_to_strings(spark, tmp_path):
    elements = [
        '{"slug":1e999,"a":12345678901234567890.5,"b":[1e-999,1.50,-0],"rooms":2,"rooms":"x"}',
        "1E+2",
        '"say \\"1.50\\", 2.50]"',
    ]
    body = f"[{', '.join(elements)}]"
    input_dir = add_rows(tmp_path / "data", search_responses=[response(1, 0, body)])
    land_snapshots(read_responses(spark, input_dir), tmp_path)
    assert to_sorted_rows(landing_table(spark, tmp_path).read()) == [
        (f'{{"fetch_id":1,"position":{n},"listing":{text}}}',)
        for n, text in enumerate(elements)
    ]
    for typed_df in (
        ingest_apartment_json(spark, input_dir),
        read_landed(spark, tmp_path, APARTMENTS),
    ):
        assert to_sorted_rows(typed_df.select("slug", "rooms")) == [(None, None)]
    assert to_sorted_rows(stream_json_ingest(spark, input_dir).select("slug")) == [
        (None,)
    ]


def test_history_includes_every_correctable_plot(spark, tmp_path):
    listing = {
        "document": [6],
        "prices": [{}, {"price": 50_000, "are_price": 500_000}],
        "land_square": 0.1,
        "micro_district": "Hill",
        "description": f"$50,000 {'x' * 5_000} 10 ares",
    }
    body = json.dumps([listing | {"slug": f"plot-{n}"} for n in range(150)])
    input_dir = add_rows(tmp_path, search_responses=[response(1, 0, body, "plots")])
    assert (
        to_sorted_rows(json_to_plot_history(spark, input_dir).select("are_price"))
        == [(5_000.0,)] * 150
    )


def test_daily_run_from_json_matches_run_on_equivalent_table(spark, any_dir, tmp_path):
    def as_choice(value):
        return choice(number(value) if integer(value) is None else value)

    rows = []
    for fetch in (
        f for f in load_responses(any_dir) if f["wins"] and f["kind"] == APARTMENTS.name
    ):
        for _, listing in iter_listings(fetch):
            fields = expected_typed_fields(listing, APARTMENTS)
            quoted_price = (
                None if fields["unit_price"] is None else int(fields["unit_price"])
            )
            prices = [
                None,
                {"price": choice(fields["price"]), "m2_price": quoted_price},
            ]
            size_columns = ("square", "kitchen_square", "ceiling_height")
            fields |= {name: as_choice(listing.get(name)) for name in size_columns}
            rows.append(
                dict(
                    fields, row_id=len(rows), snapshot_date=fetch["day"], prices=prices
                )
            )
    replies = brute_force.table(any_dir, "response_replies")
    input_dir = add_rows(tmp_path, apartment_listings=rows, model_replies=replies)
    query = f"""
        SELECT prices.*, square, kitchen_square, ceiling_height, toilet
        FROM ({plain_sql("apartments_daily_run")}) AS prices
        LEFT JOIN ({plain_sql("apartments_dimension")}) USING (slug)"""
    assert_same_rows(
        json_to_apartment_history(spark, any_dir), run_sql(query, input_dir)
    )


def test_catalog_profiles_every_field_of_every_snapshot(spark, any_dir):
    snapshots, expected = defaultdict(list), []
    for fetch in (fetch for fetch in load_responses(any_dir) if fetch["wins"]):
        snapshots[fetch["kind"], fetch["day"]] += [
            listing for _, listing in iter_listings(fetch)
        ]
    for (kind, snapshot_date), listings in snapshots.items():
        for field in {field for listing in listings for field in listing}:
            values = [
                listing[field] for listing in listings if listing.get(field) is not None
            ]
            numbers = [parsed for parsed in map(number, values) if parsed is not None]
            stats = (
                len(listings),
                len(values),
                len(numbers),
                sum(numbers) if numbers else None,
            )
            expected.append(
                (
                    f"{kind}_{snapshot_date:%d%m%Y}_json",
                    kind,
                    snapshot_date,
                    field,
                    *stats,
                )
            )
    assert_same_rows(catalog_raw_snapshots(spark, any_dir), expected)


def test_catalog_reflects_reingested_days(spark, tmp_path):
    initial_rows = [
        response(offset, offset, '[{"slug": "old"}]') for offset in range(2)
    ]
    rerun_rows = [
        response(2, 0, '[5, {"slug": "a", "Slug": {"new": [7]}}]'),
        response(3, 1, "[]"),
    ]
    for name, rows in (("first", initial_rows), ("again", rerun_rows)):
        responses_df = read_responses(
            spark, add_rows(tmp_path / name, search_responses=rows)
        )
        land_snapshots(responses_df, f"{tmp_path}/landing")
        register_snapshots(spark, f"{tmp_path}/landing", "raw")
    projection = "listing:slug::string, listing:Slug.new[0]::int"
    assert to_sorted_rows(
        spark.sql(f"SELECT {projection} FROM raw.apartments_25022025_json")
    ) == [("a", 7)]
    assert not spark.catalog.tableExists("raw.apartments_26022025_json")
