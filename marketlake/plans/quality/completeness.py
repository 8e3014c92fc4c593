"""Profile raw apartment fields for missing values and numeric type distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.choices import usd_entry
from marketlake.functions.text import has_text
from marketlake.kinds import APARTMENTS
from marketlake.sources.tables import read_table

_TEXT_FIELDS = ("slug", "district", "micro_district", "description")
_NUMERIC_FIELDS = ("rooms", "year", "toilet")
_CHOICE_FIELDS = ("square", "kitchen_square", "ceiling_height", "price")
_PROFILE_METRICS = ("missing", "blank", "as_double", "as_int")


def profile_fields(raw_listings: DataFrame) -> DataFrame:
    """Return profile counts per day and field. Metrics that do not apply to a field are null.

    Each row's check results are packed into a bitmask before deduplication, so only three values
    per row are shuffled.
    """
    checks = _build_field_checks()
    check_bits = {check: 1 << position for position, check in enumerate(checks)}
    bitmask = sum(
        F.when(condition, check_bits[check]).otherwise(0)
        for check, condition in checks.items()
    )

    def build_count_sql(field: str, metric: str) -> str:
        bit = check_bits.get((field, metric))
        return f"count_if((findings & {bit}) != 0)" if bit else "CAST(NULL AS bigint)"

    profiles = [
        F.struct(
            F.lit(field).alias("field"),
            F.count("*").alias("row_count"),
            *[
                F.expr(f"{build_count_sql(field, metric)} AS {metric}")
                for metric in _PROFILE_METRICS
            ],
        )
        for field in (*_TEXT_FIELDS, *_NUMERIC_FIELDS, *_CHOICE_FIELDS)
    ]
    return (
        raw_listings.withColumn("price", usd_entry()["price"])
        .select("snapshot_date", "row_id", bitmask.alias("findings"))
        .distinct()
        .groupBy("snapshot_date")
        .agg(F.array(*profiles).alias("profiles"))
        .select("snapshot_date", F.inline_outer("profiles"))
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily field profile of the raw apartment listings."""
    return profile_fields(read_table(spark, data_dir, APARTMENTS.listings_table))


def _build_field_checks() -> dict[tuple[str, str], Column]:
    checks = {
        (name, "missing"): F.col(name).isNull()
        for name in (*_TEXT_FIELDS, *_NUMERIC_FIELDS)
    }
    for name in _TEXT_FIELDS:
        checks[name, "blank"] = F.col(name).isNotNull() & ~has_text(name)
    for name in _CHOICE_FIELDS:
        has_double = F.isnotnull(f"{name}.double")
        has_int = F.isnotnull(f"{name}.int")
        checks[name, "missing"] = ~has_double & ~has_int
        checks[name, "as_double"] = has_double
        checks[name, "as_int"] = has_int & ~has_double
    return checks
