"""Quarantine the raw rows dropped by normalization, with a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import null_as_false
from marketlake.kinds import ListingKind, union_of_kinds
from marketlake.plans.cleaning.listings import flatten
from marketlake.plans.cleaning.normalize import validation_rules
from marketlake.sources.scratch import broadcast_if_small, new_scratch_path
from marketlake.sources.tables import read_table
from marketlake.sources.versioned import VersionedTable


def rejected_rows(raw_listings: DataFrame, kind: ListingKind) -> DataFrame:
    """Return each full raw row that normalization drops, once, with the first matching `reason`.

    Superseded rows are found by joining to the few slugs with multiple row IDs in a day, which
    avoids shuffling all rows of a heavily skewed slug into a single task.
    """
    duplicate_slugs = (
        raw_listings.filter("slug IS NOT NULL")
        .groupBy("snapshot_date", "slug")
        .agg(F.expr("nullif(max(row_id), min(row_id)) AS last_row_id"))
        .filter("last_row_id IS NOT NULL")
    )
    reason = F.when(F.col("slug").isNull(), "no_slug")
    reason = reason.when(F.col("row_id") < F.col("last_row_id"), "superseded")
    for rule_name, condition in validation_rules(kind).items():
        reason = reason.when(~null_as_false(condition), rule_name)
    return (
        flatten(raw_listings.withColumn("raw", F.struct("*")), kind)
        .join(broadcast_if_small(duplicate_slugs), ["snapshot_date", "slug"], "left")
        .select("row_id", "raw", reason.alias("reason"))
        .filter("reason IS NOT NULL")
        .dropDuplicates(["row_id"])
        .select("raw.*", "reason")
    )


def quarantine(
    raw_listings: DataFrame, kind: ListingKind, output_dir: str
) -> DataFrame:
    """Write rejected rows to the kind's quarantine table and return the full table.

    Partitions are overwritten by snapshot date, so the input must contain complete days.
    """
    table = VersionedTable(raw_listings.sparkSession, f"{output_dir}/{kind.name}")
    table.replace_parts(rejected_rows(raw_listings, kind), F.col("snapshot_date"))
    return table.read()


def quarantine_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected rows for both listing kinds and return their keys and reasons."""
    output_dir = new_scratch_path(spark, "quarantine")

    def quarantine_kind(kind: ListingKind) -> DataFrame:
        quarantined = quarantine(
            read_table(spark, data_dir, kind.listings_table), kind, output_dir
        )
        return quarantined.select("row_id", "snapshot_date", "slug", "reason")

    return union_of_kinds(spark, quarantine_kind)
