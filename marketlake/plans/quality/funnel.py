"""Count the listings that pass each cleaning step in each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import ListingKind, union_of_kinds
from marketlake.plans.cleaning.corrections import (
    apply_corrections,
    is_eligible_for_correction,
    read_corrections,
    was_corrected,
)
from marketlake.plans.cleaning.listings import read_listings
from marketlake.plans.cleaning.publishing import is_publishable


def compute_funnel(
    listings: DataFrame, corrections: DataFrame, kind: ListingKind
) -> DataFrame:
    """Return daily row counts for each stage, from raw rows to published listings."""
    raw_counts = listings.groupBy("snapshot_date").agg(
        F.count("*").alias("raw_rows"), F.count_distinct("slug").alias("slugs")
    )
    cleaned_counts = (
        apply_corrections(listings, corrections, kind)
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("valid"),
            F.count_if("is_anomaly").alias("flagged"),
            F.count_if(is_eligible_for_correction()).alias("eligible"),
            F.count_if(was_corrected()).alias("corrected"),
            F.count_if(is_publishable(kind)).alias("published"),
        )
    )
    return raw_counts.join(cleaned_counts, "snapshot_date", "left").fillna(0)


def daily_run_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel of every run for both listing kinds."""

    def compute_for_kind(kind: ListingKind) -> DataFrame:
        listings = read_listings(spark, data_dir, kind)
        return compute_funnel(listings, read_corrections(spark, data_dir, kind), kind)

    return union_of_kinds(spark, compute_for_kind)
