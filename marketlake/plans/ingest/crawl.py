"""Discover the fields of the raw listings and their observed JSON types.

Listings are parsed into variants and flattened level by level. Each pass expands several levels
without a shuffle, and only the counts are shuffled. More deeply nested values are materialized for
the next pass.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions import strict_json
from marketlake.plans.ingest.responses import (
    parse_fetches,
    read_responses,
    explode_fetches,
)
from marketlake.sources.scratch import materialize, new_scratch_path
from marketlake.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

_LEVELS_PER_PASS = 5
_UNREADABLE = "unreadable"

_JSON_TYPE_SQL = f"""CASE
    WHEN json_type IS NOT NULL THEN json_type
    WHEN value IS NULL THEN '{_UNREADABLE}'
    WHEN members IS NOT NULL THEN 'object'
    WHEN elements IS NOT NULL THEN 'array'
    ELSE coalesce(
        map('VOID', 'null', 'STRING', 'string', 'BOOLEAN', 'boolean', 'BIGINT', 'integer')
            [schema_of_variant(value)],
        'fraction')
    END"""


def daily_field_counts(responses: DataFrame) -> DataFrame:
    """Count the `occurrences` of listing fields by kind, day, `path` and `json_type`.

    Logs a warning with the number of successful responses whose body cannot be parsed.
    """
    elements = explode_fetches(parse_fetches(responses))
    pending = elements.filter("problem IS NULL OR problem = 'unreadable_body'").select(
        "kind",
        F.col("snapshot_date").alias("day"),
        *[F.lit(None).cast("string").alias(name) for name in ("path", "json_type")],
        F.when(F.isnull("problem"), strict_json.parse_for_types(F.col("text"))).alias(
            "value"
        ),
    )
    pass_counts = []
    while True:
        expanded = reduce(
            lambda df, _: _expand_json_level(df), range(_LEVELS_PER_PASS), pending
        )
        pass_counts.append(
            materialize(expanded.groupBy("kind", "day", "path", "json_type").count())
        )
        type_counts = dict(pass_counts[-1].groupBy("json_type").sum("count").collect())
        if _UNREADABLE in type_counts:
            logger.warning(
                "The crawl skips %d unreadable bodies.", type_counts[_UNREADABLE]
            )
        if None not in type_counts:
            break
        pending = materialize(expanded.filter("json_type IS NULL"))
    counts = reduce(DataFrame.union, pass_counts).dropna(subset=["path", "json_type"])
    return counts.withColumnRenamed("count", "occurrences")


def merged_schema(counts: DataFrame) -> DataFrame:
    """Aggregate daily counts. `is_choice` marks paths with more than one non-null type."""
    num_types = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("kind", "path")
    )
    return (
        counts.groupBy("kind", "path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .withColumn("is_choice", num_types > 1)
    )


def crawl(responses: DataFrame, output_dir: str) -> DataFrame:
    """Count the fields in complete days of responses and store each kind's cumulative schema.

    New fields are added and existing ones are kept. Recrawling a day does not double-count it.
    """
    spark = responses.sparkSession
    counts_table = VersionedTable(spark, f"{output_dir}/daily_counts")
    new_counts = daily_field_counts(responses).hint("rebalance", "kind", "day")
    counts_table.replace_parts(new_counts, F.concat_ws("-", "kind", "day"))
    schemas_table = VersionedTable(spark, f"{output_dir}/schemas")
    schemas_table.replace(merged_schema(counts_table.read()), F.col("kind"))
    return schemas_table.read()


def crawl_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the fields and types found in all recorded responses."""
    return crawl(read_responses(spark, data_dir), new_scratch_path(spark, "crawl"))


def _expand_json_level(df: DataFrame) -> DataFrame:
    """Set each row's `json_type` and add an untyped row for each direct child of its `value`."""
    parent = f"array(struct(path, {_JSON_TYPE_SQL} AS json_type, CAST(NULL AS variant) AS value))"
    member = "struct(concat_ws('.', path, m.key) AS path, json_type, m.value AS value)"
    element = "struct(concat(path, '[]') AS path, json_type, e AS value)"
    children = f"""coalesce(
        transform(map_entries(members), m -> {member}),
        transform(elements, e -> {element}),
        array())"""
    return df.selectExpr(
        "*",
        "try_cast(value AS map<string, variant>) AS members",
        "try_cast(value AS array<variant>) AS elements",
    ).selectExpr("kind", "day", f"inline(concat({parent}, {children}))")
