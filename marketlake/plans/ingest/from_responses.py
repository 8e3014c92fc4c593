"""End-to-end jobs that land raw source responses and build tables from the landed files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.times import is_on_days
from marketlake.kinds import APARTMENTS, PLOTS, ListingKind
from marketlake.plans.cleaning.listings import computed_unit_price
from marketlake.plans.cleaning.normalize import normalize
from marketlake.plans.cleaning.publishing import filter_publishable
from marketlake.plans.daily.job import DailyTables, update_tables
from marketlake.plans.daily.summary import market_summary
from marketlake.plans.enrichment.calls import ModelCaller
from marketlake.plans.enrichment.described_area import described_area_rule
from marketlake.plans.ingest.landing import land_snapshots, read_landed_listings
from marketlake.plans.ingest.responses import read_responses
from marketlake.sources.scratch import new_scratch_path
from marketlake.sources.tables import read_table
from marketlake.sources.versioned import publish


def summarize_responses(
    responses: DataFrame, kind: ListingKind, output_dir: str
) -> DataFrame:
    """Land the responses for `kind`, then write and return its uncorrected market summary."""
    landing_path = _land_responses(responses, kind, output_dir)
    listings = read_landed_listings(responses.sparkSession, landing_path, kind)
    priced = normalize(listings, kind).withColumn(
        kind.unit_price, computed_unit_price(kind)
    )
    summary = market_summary(filter_publishable(priced, kind), kind)
    return publish(summary, f"{output_dir}/{kind.name}_daily_summary")


def json_to_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily apartment market summary directly from the recorded responses."""
    responses = read_responses(spark, data_dir)
    return summarize_responses(
        responses, APARTMENTS, new_scratch_path(spark, "json-summary")
    )


def run_from_responses(
    responses: DataFrame,
    replies: DataFrame | ModelCaller | Column,
    kind: ListingKind,
    output_dir: str,
    days: Sequence[date] | None = None,
) -> DailyTables:
    """Land the responses for `days` (default: all) and run `update_tables` on the landed files."""
    if days is not None:
        responses = responses.filter(is_on_days(F.col("fetched_at"), days))
    landing_path = _land_responses(responses, kind, output_dir)
    listings = read_landed_listings(responses.sparkSession, landing_path, kind)
    return update_tables(listings, replies, kind, output_dir, days)


def json_to_apartment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the apartments job on raw responses; return the price history with current attributes."""
    responses = read_responses(spark, data_dir)
    replies = read_table(spark, data_dir, "response_replies")
    tables = run_from_responses(
        responses, replies, APARTMENTS, new_scratch_path(spark, "json-history")
    )
    active_listings = tables.dimension.read()
    attributes = active_listings.select(
        "slug", "square", "kitchen_square", "ceiling_height", "toilet"
    )
    return tables.prices.read().join(attributes, "slug", "left")


def json_to_plot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plot price history from raw responses, correcting areas from the descriptions."""
    responses = read_responses(spark, data_dir)
    output_dir = new_scratch_path(spark, "json-history")
    return run_from_responses(
        responses, described_area_rule(), PLOTS, output_dir
    ).prices.read()


def _land_responses(responses: DataFrame, kind: ListingKind, output_dir: str) -> str:
    landing_path = f"{output_dir}/landing"
    land_snapshots(responses.filter(F.col("kind") == kind.name), landing_path)
    return landing_path
