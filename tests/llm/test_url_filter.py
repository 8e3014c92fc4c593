import random

import duckdb
import pytest

from marketlake.llm.url_filter import (
    SITE_RULES,
    URL_VERDICTS_SQL,
    classify_urls,
    url_verdicts,
)
from tests.llm.samples import sort_rows, with_clashing_columns


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def collect_verdicts(df, rules, **options):
    classified_df = (
        classify_urls(df, rules, **options).orderBy("row.page_id").drop("row")
    )
    return [tuple(row) for row in classified_df.collect()]


def test_classifies_edge_case_urls(spark):
    long_path = "/es" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org/es", "example.org", "/es", "org/", "allow"),
        ("http://example.org/es", "example.org", "/es", "org/", "allow"),
        (
            "x://É.Example.ORG/es/#a",
            "É.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "http://example.org/en/19\n?a",
            "example.org",
            "/en/19\n",
            "example.org/en/1",
            "block",
        ),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("://com/de/x://org/", "com", "/de/x://org/", "com/de/", "block"),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    ]
    df = with_clashing_columns(pages(spark, [case[0] for case in cases]))
    assert collect_verdicts(df, SITE_RULES) == [case[1:] for case in cases]


def test_random_rules_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randrange(7)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(60)
    ]
    urls = [generate_host_and_path() for _ in range(600)]
    expected = []
    for host, path in urls:
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        expected.append((host, path, rule, verdict))
    df = pages(spark, [f"https://{host}{path}" for host, path in urls])
    site_rules = [(verdict, host + path) for verdict, host, path in rules]
    assert collect_verdicts(df, site_rules, default="block") == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_verdicts(pages(spark, []), SITE_RULES) == []


def test_rejects_rules_exceeding_broadcast_limit(spark, tight_limits):
    with pytest.raises(ValueError, match="maxBroadcastBytes"):
        classify_urls(pages(spark, []), SITE_RULES)


def test_sample_verdicts_match_sql_without_shuffle(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
    verdicts_df = url_verdicts(spark, data_dir)
    assert sort_rows(verdicts_df.collect()) == sort_rows(
        connection.sql(URL_VERDICTS_SQL).fetchall()
    )
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "html" not in plan
