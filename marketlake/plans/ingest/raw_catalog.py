"""Register landed snapshots as catalog views so that raw listings can be queried in SQL.

Each view exposes `fetch_id`, `position` and a variant `listing` column. A variant needs no declared
schema, preserves each value's JSON type, and has case-sensitive field names:

    SELECT listing:slug::string, listing:prices[1].price FROM apartments_22022025_json
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions import strict_json
from marketlake.kinds import KINDS
from marketlake.plans.daily.workflow import DATABASE
from marketlake.plans.ingest.landing import DAY_FORMAT, land_snapshots, landing_table
from marketlake.plans.ingest.responses import read_responses
from marketlake.sources.catalog import (
    create_database,
    create_or_alter_view,
    qualified_name,
    register_files,
)
from marketlake.sources.scratch import new_scratch_path
from marketlake.sources.tables import empty_frame

_TABLE_NAME_PATTERN = f"({'|'.join(kind.name for kind in KINDS)})_([0-9]{{8}})_json"


def register_snapshots(
    spark: SparkSession, root: str, database: str = DATABASE
) -> list[str]:
    """Register a view per snapshot at `root`, drop stale views, and return the registered names."""
    table = landing_table(spark, root)
    if not table.exists:
        return []
    strict_json.allow_duplicate_keys(spark)
    create_database(spark, database, f"{root}/catalog")
    files_table = qualified_name(database, "landing_files")
    register_files(table, files_table)
    view_names = []
    for write_id, partition in table.partitions():
        view_names.append(f"{partition.replace('-', '_')}_json")
        query = f"""
            SELECT inline(array(from_json(value, 'fetch_id bigint, position int, listing variant')))
            FROM {files_table}
            WHERE write = '{write_id}' AND part = '{partition}' AND value RLIKE '^[^,]*,[^,]*,[^:]*:[{{]'"""
        create_or_alter_view(spark, qualified_name(database, view_names[-1]), query)
    for view in spark.sql("SHOW VIEWS IN IDENTIFIER(?)", [database]).collect():
        if (
            re.fullmatch(_TABLE_NAME_PATTERN, view.viewName)
            and view.viewName not in view_names
        ):
            spark.sql(f"DROP VIEW IF EXISTS {qualified_name(database, view.viewName)}")
    return view_names


def describe_snapshots(
    spark: SparkSession, view_names: list[str], database: str = DATABASE
) -> DataFrame:
    """Profile the top-level fields of each snapshot, counting non-null and numeric values."""
    snapshots = (
        spark.table(qualified_name(database, name)).select(F.lit(name), "listing")
        for name in view_names
    )
    empty_df = empty_frame(
        spark, StructType.fromDDL("table_name string, listing variant")
    )
    fields = F.posexplode_outer(F.col("listing").cast("map<string, variant>"))
    number = strict_json.as_number(F.col("value"))
    kind, day = (
        F.regexp_extract("table_name", _TABLE_NAME_PATTERN, group) for group in (1, 2)
    )
    return (
        reduce(DataFrame.union, snapshots, empty_df)
        .select("table_name", fields.alias("place", "member", "value"))
        .groupBy("table_name", "member")
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS leading"),
            F.count_if(~F.is_variant_null("value")).alias("filled"),
            F.count(number).alias("numbers"),
            F.sum(number).alias("number_sum"),
        )
        .select(
            "table_name",
            kind.alias("kind"),
            F.to_date(day, DAY_FORMAT).alias("snapshot_date"),
            "member",
            F.sum("leading").over(Window.partitionBy("table_name")).alias("row_count"),
            "filled",
            "numbers",
            "number_sum",
        )
        .filter("member IS NOT NULL")
    )


def catalog_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all responses, register each snapshot in the catalog, and profile its fields."""
    root = new_scratch_path(spark, "landing")
    land_snapshots(read_responses(spark, data_dir), root)
    return describe_snapshots(spark, register_snapshots(spark, root))
