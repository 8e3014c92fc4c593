"""Daily trends in prices and total asking value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import sum_where
from marketlake.functions.times import day_array
from marketlake.kinds import APARTMENTS
from marketlake.operators.snapshots import with_previous_snapshot, snapshot_days
from marketlake.plans.cleaning.listings import (
    filter_plausible_computed_prices,
    deduplicate_daily_listings,
    deduplicate_for_timelines,
    read_listings,
)

WEEK_DAYS = 7


def price_trend(apartments: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and week-over-week price per square meter by micro-district."""
    date_window = Window.partitionBy("micro_district").orderBy(
        F.unix_date("snapshot_date")
    )
    rolling_window = date_window.rangeBetween(1 - WEEK_DAYS, 0)
    week_ago_window = date_window.rangeBetween(-WEEK_DAYS, -WEEK_DAYS)
    sqm_price = F.col("price") / F.col("area")
    return (
        filter_plausible_computed_prices(deduplicate_daily_listings(apartments))
        .filter("micro_district IS NOT NULL")
        .groupBy("micro_district", "snapshot_date")
        .agg(
            F.count("*").alias("listings"),
            F.sum("price_usd").alias("price"),
            F.sum("square").alias("area"),
        )
        .select(
            "micro_district",
            "snapshot_date",
            "listings",
            sqm_price.alias("sqm_price"),
            (
                F.sum("price").over(rolling_window) / F.sum("area").over(rolling_window)
            ).alias("sqm_price_7d"),
            F.count("*").over(rolling_window).cast("int").alias("days_7d"),
            (sqm_price / F.max(sqm_price).over(week_ago_window)).alias("week_ratio"),
        )
    )


def chained_index(apartments: DataFrame) -> DataFrame:
    """Compute a chained daily price index (base 100) for each district.

    Only listings matched across consecutive snapshots contribute, so changes in the market mix do
    not affect the index.
    """
    days = snapshot_days(apartments)
    valid_listings = filter_plausible_computed_prices(
        deduplicate_for_timelines(apartments)
    ).filter("district IS NOT NULL")
    log_ratio = F.ln(F.col("now.sqm_price") / F.col("before.sqm_price"))
    link_stats = F.struct(
        F.count(log_ratio).alias("matched"), F.avg(log_ratio).alias("log_link")
    )
    daily_stats = F.try_element_at("steps", "snapshot_date")
    log_link = F.coalesce(daily_stats["log_link"], F.lit(0.0))
    cumulative_window = Window.partitionBy("district").orderBy("snapshot_date")
    return (
        with_previous_snapshot(
            valid_listings, ["slug", "district"], ["sqm_price"], days
        )
        .groupBy("district", "snapshot_date")
        .agg(link_stats.alias("step"))
        .groupBy("district")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("snapshot_date", "step"))).alias(
                "steps"
            )
        )
        .select("*", F.explode(day_array(days)).alias("snapshot_date"))
        .select(
            "district",
            "snapshot_date",
            F.coalesce(daily_stats["matched"], F.lit(0)).alias("matched"),
            F.exp(log_link).alias("link"),
            (F.exp(F.sum(log_link).over(cumulative_window)) * 100).alias("price_index"),
        )
    )


def value_breakdown(listings: DataFrame) -> DataFrame:
    """Break down the daily change in each micro-district's total asking value.

    The components are market entries, exits, price increases and price cuts.
    """
    days = snapshot_days(listings)
    valid_listings = deduplicate_for_timelines(listings).filter(
        "price_usd > 0 AND micro_district IS NOT NULL"
    )
    previous_price = F.col("before.price_usd")
    current_price = F.col("now.price_usd")
    return (
        with_previous_snapshot(
            valid_listings, ["slug", "micro_district"], ["price_usd"], days
        )
        .filter(F.col("snapshot_date").isin(days[1:]))
        .groupBy("snapshot_date", "micro_district")
        .agg(
            F.count_if(previous_price.isNull()).alias("entered"),
            F.count_if(current_price.isNull()).alias("exited"),
            sum_where(previous_price.isNotNull(), previous_price).alias("value_before"),
            sum_where(previous_price.isNull(), current_price).alias("entered_value"),
            sum_where(current_price.isNull(), previous_price).alias("exited_value"),
            sum_where(
                current_price > previous_price, current_price - previous_price
            ).alias("raised_value"),
            sum_where(
                current_price < previous_price, previous_price - current_price
            ).alias("cut_value"),
            sum_where(current_price.isNotNull(), current_price).alias("value_now"),
        )
    )


def market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and weekly apartment price per square meter for each micro-district."""
    return price_trend(read_listings(spark, data_dir, APARTMENTS))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chained daily apartment price index for each district."""
    return chained_index(read_listings(spark, data_dir, APARTMENTS))


def market_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily change in total apartment asking value for each micro-district."""
    return value_breakdown(read_listings(spark, data_dir, APARTMENTS))
