"""Report duplicate listings within a snapshot and conflicts that affect deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import null_as_false
from marketlake.kinds import APARTMENTS, ListingKind
from marketlake.operators.groups import repartition_unless_skewed
from marketlake.plans.cleaning.listings import read_listings
from marketlake.plans.cleaning.normalize import is_valid


def find_duplicates(listings: DataFrame, kind: ListingKind) -> DataFrame:
    """Return one row for each snapshot date and slug with multiple row IDs.

    `conflicting` is true if the duplicates differ in price or area. `evicts_valid` is true if
    deduplication keeps an invalid row and drops a valid one.
    """
    valid_flag = null_as_false(is_valid(kind)).alias("valid")
    candidates = listings.select(
        "snapshot_date", "slug", "row_id", "price_usd", kind.area, valid_flag
    )
    return (
        repartition_unless_skewed(
            candidates.filter("slug IS NOT NULL"), ["snapshot_date", "slug"]
        )
        .distinct()
        .groupBy("snapshot_date", "slug")
        .agg(
            F.count("*").alias("copies"),
            F.max("row_id").alias("kept_row_id"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
            (_has_multiple_values("price_usd") | _has_multiple_values(kind.area)).alias(
                "conflicting"
            ),
            (F.bool_or("valid") & ~F.max_by("valid", "row_id")).alias("evicts_valid"),
        )
        .filter("copies > 1")
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report apartments that appear more than once in a daily snapshot."""
    return find_duplicates(read_listings(spark, data_dir, APARTMENTS), APARTMENTS)


def _has_multiple_values(col_name: str) -> Column:
    """Build an aggregate that checks for multiple distinct values, counting null as a value."""
    partly_null = F.count(col_name).between(1, F.count("*") - 1)
    return partly_null | null_as_false(F.min(col_name) < F.max(col_name))
