"""Find text model calls that could have reused an earlier reply to an identical request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.kinds import APARTMENTS, ListingKind
from marketlake.plans.cleaning.listings import deduplicate_daily_listings, read_listings
from marketlake.plans.enrichment.requests import EXCERPT_LENGTH, excerpt
from marketlake.sources.tables import read_table


def find_reusable_replies(
    listings: DataFrame, replies: DataFrame, kind: ListingKind
) -> DataFrame:
    """For each call, find the earliest prior successful call with the same slug, text and figures.

    Texts are compared by their SHA-256, so that only a digest is shuffled.
    """
    calls = (
        replies.filter(F.col("kind") == kind.name)
        .groupBy("slug", "snapshot_date")
        .agg(F.expr("max(reply_id) FILTER (WHERE reply IS NOT NULL) AS answer_id"))
    )
    digest = F.unhex(F.sha2(excerpt(EXCERPT_LENGTH), 256))
    request_inputs = deduplicate_daily_listings(listings.withColumn("digest", digest))
    prior_calls_window = (
        Window.partitionBy(
            "slug", "digest", kind.area, "price_usd", kind.quoted_unit_price
        )
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    answered_on = F.when(F.col("answer_id").isNotNull(), F.col("snapshot_date"))
    return request_inputs.join(calls, ["slug", "snapshot_date"]).select(
        "slug",
        "snapshot_date",
        F.min(answered_on).over(prior_calls_window).alias("reuse_from"),
        F.first("answer_id", ignorenulls=True)
        .over(prior_calls_window)
        .alias("reuse_reply_id"),
    )


def reusable_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every recorded apartment call with the earlier reply it could have reused, if any."""
    replies = read_table(spark, data_dir, "model_replies")
    return find_reusable_replies(
        read_listings(spark, data_dir, APARTMENTS), replies, APARTMENTS
    )
