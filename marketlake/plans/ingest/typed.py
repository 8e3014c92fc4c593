"""Parse loosely typed listing JSON into typed rows using a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import strict_json
from marketlake.functions.choices import USD_POSITION
from marketlake.kinds import APARTMENTS, PLOTS, ListingKind
from marketlake.operators.snapshots import snapshot_days
from marketlake.plans.ingest.responses import (
    parse_fetches,
    summarize_page_fetches,
    read_responses,
    explode_fetches,
    latest_successful_fetches,
)
from marketlake.sources.scratch import cached, new_scratch_path
from marketlake.sources.versioned import VersionedTable

_COMMON_FIELD_TYPES = {
    "slug": "text",
    "longitude": "double",
    "latitude": "double",
    "prices": "prices",
}

# Fields and their expected types for each listing kind.
FIELD_TYPES = {
    APARTMENTS.name: {
        **_COMMON_FIELD_TYPES,
        **dict.fromkeys(("square", "kitchen_square", "ceiling_height"), "double"),
        **dict.fromkeys(("floor", "floors", "year", "toilet"), "int"),
        **dict.fromkeys(("serie", "rooms", "condition"), "int"),
        **dict.fromkeys(
            ("district", "micro_district", "description", "updated_at"), "text"
        ),
    },
    PLOTS.name: {
        **_COMMON_FIELD_TYPES,
        "land_square": "double",
        "document": "codes",
        **dict.fromkeys(("district", "micro_district", "land_location"), "text"),
        **dict.fromkeys(("description", "updated_at"), "text"),
    },
}

_FIELD_PARSERS = {
    "text": strict_json.as_string,
    "double": strict_json.as_number,
    "int": strict_json.as_integer,
    "codes": strict_json.as_integers,
}


def listing_schema(kind: ListingKind) -> str:
    """Return the DDL schema for `kind`. Fields are read as variants and type-checked afterwards."""
    return ", ".join(f"{name} variant" for name in FIELD_TYPES[kind.name])


def usd_number(prices: Column, field_name: str) -> Column:
    """Extract a numeric field from the USD entry of the `prices` variant."""
    value = F.try_variant_get(prices, f"$[{USD_POSITION}].{field_name}", "variant")
    return strict_json.as_number(value)


def typed_columns(kind: ListingKind) -> list[Column | str]:
    """Return lineage columns and the typed fields of a `listing` struct read with `listing_schema`.

    A field that is missing or has the wrong JSON type becomes null without affecting other fields.
    """
    columns = {}
    for name, field_type in FIELD_TYPES[kind.name].items():
        value = F.col("listing")[name]
        if field_type == "prices":
            columns["price_usd"] = usd_number(value, "price")
            columns[kind.unit_price] = usd_number(value, kind.quoted_unit_price)
        else:
            columns[name] = _FIELD_PARSERS[field_type](value)
    fields = [column.alias(name) for name, column in columns.items()]
    return ["fetch_id", "position", "snapshot_date", *fields]


def ingest_json(
    responses: DataFrame, kind: ListingKind, output_dir: str
) -> VersionedTable:
    """Write typed rows for `kind` to `listings` by day, and quarantine bad records in `set_aside`.

    `responses` must contain every fetch for the days being ingested. Other days are preserved.
    """
    spark = responses.sparkSession
    listings = VersionedTable(spark, f"{output_dir}/listings")
    quarantine = VersionedTable(spark, f"{output_dir}/set_aside")
    partition_col = F.col("snapshot_date")
    with cached(parse_fetches(responses.filter(F.col("kind") == kind.name))) as fetches:
        page_stats = summarize_page_fetches(fetches)
        days = [day.isoformat() for day in snapshot_days(page_stats)]
        bad_records = explode_fetches(fetches).filter("problem IS NOT NULL")
        quarantine.replace_parts(
            bad_records.hint("rebalance", partition_col), partition_col, outdated=days
        )
        valid_records = explode_fetches(
            latest_successful_fetches(fetches, page_stats)
        ).filter("problem IS NULL")
        parsed = valid_records.withColumn(
            "listing", strict_json.parse("text", listing_schema(kind))
        )
        listings.replace_parts(
            parsed.select(*typed_columns(kind)), partition_col, outdated=days
        )
    return listings


def ingest_apartment_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed apartment listings from the recorded responses."""
    responses = read_responses(spark, data_dir)
    return ingest_json(responses, APARTMENTS, new_scratch_path(spark, "ingest")).read()


def ingest_plot_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed land plot listings from the recorded responses."""
    return ingest_json(
        read_responses(spark, data_dir), PLOTS, new_scratch_path(spark, "ingest")
    ).read()
