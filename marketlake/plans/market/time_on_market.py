"""Kaplan-Meier estimate of time on market, treating active listings as right-censored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import sum_where
from marketlake.functions.times import utc_date
from marketlake.plans.history.stored import read_stored_prices


def survival_curve(versions: DataFrame) -> DataFrame:
    """Estimate, per kind, the fraction of listings that stay on the market longer than `days`.

    Listings present on the first day of the history are excluded because their start date is
    unknown. Listings are pre-aggregated into date cohorts, so window sizes are bounded by the date
    range rather than the number of listings.
    """
    is_delisted = F.count("effective_to") == F.count("*")
    cohorts = (
        versions.filter("unit_price IS NOT NULL")
        .groupBy("kind", "slug")
        .agg(
            utc_date(F.min("effective_from")).alias("listed_on"),
            F.when(is_delisted, utc_date(F.max("effective_to"))).alias("gone_on"),
            utc_date(F.max("effective_from")).alias("changed_on"),
        )
        .groupBy("kind", "listed_on", "gone_on")
        .agg(F.count("*").alias("slugs"), F.max("changed_on").alias("changed_on"))
    )
    kind_window = Window.partitionBy("kind")
    end_date = F.coalesce("gone_on", F.max("changed_on").over(kind_window))
    slug_count = F.col("slugs")
    delisted_date = F.col("gone_on")
    at_risk = F.sum(F.expr("delisted + still_listed")).over(
        kind_window.orderBy(F.desc("days"))
    )
    survival = F.product(F.expr("1 - delisted / at_risk")).over(
        kind_window.orderBy("days")
    )
    return (
        cohorts.withColumns(
            {
                "first_day": F.min("listed_on").over(kind_window),
                "days": F.greatest(F.datediff(end_date, "listed_on"), F.lit(0)),
            }
        )
        .filter("listed_on > first_day")
        .groupBy("kind", "days")
        .agg(
            sum_where(delisted_date.isNotNull(), slug_count).alias("delisted"),
            sum_where(delisted_date.isNull(), slug_count).alias("still_listed"),
        )
        .select("kind", "days", at_risk.alias("at_risk"), "delisted", "still_listed")
        .withColumn("survival", survival)
    )


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves for apartments and plots from the stored price histories."""
    return survival_curve(read_stored_prices(spark, data_dir))
