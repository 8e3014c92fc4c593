"""Write source responses to the landing zone as one raw JSON snapshot per listing kind and day.

A snapshot is a JSON Lines directory named like `apartments-22022025`. Each line holds one element
with all its fields, plus the `fetch_id` and `position` that locate it in the snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import strict_json
from marketlake.kinds import PLOTS, ListingKind
from marketlake.plans.cleaning.listings import plot_purpose
from marketlake.plans.ingest.responses import (
    parse_fetches,
    summarize_page_fetches,
    read_responses,
    explode_fetches,
    latest_successful_fetches,
)
from marketlake.plans.ingest.typed import listing_schema, typed_columns
from marketlake.sources.scratch import cached, new_scratch_path
from marketlake.sources.versioned import VersionedTable

DAY_FORMAT = "ddMMyyyy"
_JSON_LINE_SQL = """concat('{"fetch_id":', fetch_id, ',"position":', position, ',"listing":', text, '}')"""


def landing_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the landing table, which has one partition per snapshot."""
    return VersionedTable(spark, root, file_format="text")


def land_snapshots(responses: DataFrame, root: str) -> DataFrame:
    """Land each kind and day that has a successful fetch, overwriting only those snapshots.

    Returns:
        One row per kind and day with any fetch: the snapshot name and the counts of pages,
        elements, failed fetches and superseded fetches.
    """
    snapshot_name = _snapshot_name()
    with cached(parse_fetches(responses)) as fetches:
        page_stats = summarize_page_fetches(fetches)
        # A day with only empty successful pages has no rows, but still overwrites its old snapshot.
        fetched_snapshots = (
            page_stats.filter("good > 0").select(snapshot_name).distinct().collect()
        )
        elements = explode_fetches(latest_successful_fetches(fetches, page_stats))
        landing_table(responses.sparkSession, root).replace_parts(
            elements.select(
                F.expr(_JSON_LINE_SQL).alias("value"), snapshot_name.alias("part")
            ),
            part=F.col("part"),
            outdated=[snapshot for (snapshot,) in fetched_snapshots],
        )
    return page_stats.groupBy(
        "kind", "snapshot_date", snapshot_name.alias("snapshot_name")
    ).agg(
        F.count("winner").alias("pages"),
        F.expr("coalesce(sum(winner_size), 0) AS elements"),
        F.sum("failed").alias("failed_fetches"),
        F.expr("sum(good) - count(winner) AS replaced_fetches"),
    )


def read_landed(spark: SparkSession, root: str, kind: ListingKind) -> DataFrame:
    """Read typed listings from the landed snapshots for `kind`.

    `snapshot_date` is derived from the directory name, so filtering on it prunes partitions.
    """
    return _read_landed_json(spark, root, kind).select(*typed_columns(kind))


def read_landed_listings(
    spark: SparkSession, root: str, kind: ListingKind
) -> DataFrame:
    """Read the same listings as `read_landed`, in the flattened schema that the jobs expect."""
    flattened = (
        _read_landed_json(spark, root, kind)
        .select("listing", *typed_columns(kind))
        .withColumnRenamed(kind.unit_price, kind.quoted_unit_price)
        .withColumn("row_id", F.struct("fetch_id", "position"))
    )
    if kind.name == PLOTS.name:
        derived_columns = {"purpose": plot_purpose(F.col("document"))}
    else:
        derived_columns = {
            "kitchen": F.col("kitchen_square"),
            "ceiling": F.col("ceiling_height"),
            "kitchen_square": _as_choice(F.col("listing.kitchen_square")),
            "ceiling_height": _as_choice(F.col("listing.ceiling_height")),
        }
    return flattened.withColumns(derived_columns).drop("listing")


def land_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all recorded responses and return load statistics per kind and day."""
    return land_snapshots(
        read_responses(spark, data_dir), new_scratch_path(spark, "landing")
    )


def _snapshot_name() -> Column:
    return F.concat_ws("-", "kind", F.date_format("snapshot_date", DAY_FORMAT))


def _read_landed_json(spark: SparkSession, root: str, kind: ListingKind) -> DataFrame:
    table = landing_table(spark, root)
    if not table.exists:
        raise FileNotFoundError(f"Nothing has been landed at {root}.")
    strict_json.allow_duplicate_keys(spark)
    schema = f"fetch_id bigint, position int, listing struct<{listing_schema(kind)}>, part string"
    return (
        spark.read.options(basePath=table.data_folder, **strict_json.STRICT_OPTIONS)
        .json(
            table.folders(name for name in table.parts if name.startswith(kind.name)),
            schema,
        )
        .filter("listing IS NOT NULL")
        .withColumn(
            "snapshot_date", F.to_date(F.substring_index("part", "-", -1), DAY_FORMAT)
        )
    )


def _as_choice(value: Column) -> Column:
    """Convert a JSON number to a double/int choice struct by its source type; otherwise null."""
    number = strict_json.as_number(value)
    integer = strict_json.as_integer(value)
    choice = F.struct(
        F.when(integer.isNull(), number).alias("double"), integer.alias("int")
    )
    return F.when(number.isNotNull(), choice)
