"""Resolve the listing version in effect on each day and compute daily price statistics.

A *span* is a `price` valid from `first_day` to `last_day` inclusive, in days since the Unix epoch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import sum_where
from marketlake.functions.times import (
    MICROS_PER_HOUR,
    end_micros,
    epoch_day,
    start_micros,
)
from marketlake.operators.groups import GroupProfile, repartition_unless_skewed
from marketlake.operators.quantiles import histogram, lower_quantiles
from marketlake.operators.ranking import latest_per_key
from marketlake.sources.scratch import materialize

# A version applies to a day if it is in effect at this hour (UTC).
AS_OF_HOUR = 12

# Prices are bucketed on a nearly logarithmic scale, where each bucket is 0.1% wide.
_BUCKETS_PER_LOG_UNIT = 1_000


def version_start_day_range(versions: DataFrame) -> range:
    """Return the epoch days from the earliest to the latest version start, inclusive."""
    start_day = epoch_day(start_micros())
    min_day, max_day = versions.agg(F.min(start_day), F.max(start_day)).first()
    return range(0) if min_day is None else range(min_day, max_day + 1)


def resolve_price_spans(versions: DataFrame, price: str, days: range) -> DataFrame:
    """Return each `slug`'s spans in `days`, resolving overlaps by latest start, then highest price.

    Versions are deduplicated per day range, so the number of days bounds a slug's row count. Only
    overlapping versions are exploded into single days, to select one version for each day.
    """
    cutoff_micros = AS_OF_HOUR * MICROS_PER_HOUR + 1
    start_day = F.greatest(
        epoch_day(start_micros() - cutoff_micros) + 1, F.lit(days.start)
    )
    end_day = F.least(epoch_day(end_micros() - cutoff_micros), F.lit(days.stop - 1))
    spans = (
        versions.dropna(subset=["slug", "effective_from"])
        .withColumns({"starts": start_day, "ends": end_day})
        .filter("starts <= ends")
    )
    priority = ["effective_from", price]
    window = Window.partitionBy("slug").orderBy("starts", "ends")
    prev_max_end = F.max("ends").over(window.rowsBetween(Window.unboundedPreceding, -1))
    overlaps = (F.col("starts") <= prev_max_end) | (
        F.lead("starts").over(window) <= F.col("ends")
    )
    segments = (
        latest_per_key(
            repartition_unless_skewed(spans, ["slug"]),
            ["slug", "starts", "ends"],
            priority,
        )
        .withColumn("overlaps", overlaps)
        .selectExpr(
            "*", "explode(sequence(starts, if(`overlaps`, ends, starts))) AS first_day"
        )
        .selectExpr("*", "if(`overlaps`, first_day, ends) AS last_day")
    )
    deduplicated = latest_per_key(segments, ["slug", "first_day"], priority)
    return deduplicated.select(
        "slug", F.col(price).alias("price"), "first_day", "last_day"
    )


def daily_statistics(spans: DataFrame) -> DataFrame:
    """Compute the `priced` and `unpriced` span counts, `mean` and lower `median` for each `day`.

    Spans are aggregated into running totals per narrow price bucket. Only the bucket containing
    a day's median is expanded into individual prices for that day.
    """
    bucket = F.floor(F.asinh("price") * _BUCKETS_PER_LOG_UNIT).alias("band")
    spans = materialize(spans.select(bucket, "price", "first_day", "last_day"))
    buckets = materialize(_daily_price_buckets(spans))
    priced = buckets.filter("band IS NOT NULL")
    profile = GroupProfile.measure(priced, ["day"])
    median_buckets = materialize(
        lower_quantiles(priced, profile, "band", middle=0.5).drop("weight")
    )

    in_median_bucket = F.expr("band = middle AND day BETWEEN first_day AND last_day")
    # Safe to broadcast: there is only one median bucket per day.
    exact_bins = histogram(
        spans.join(F.broadcast(median_buckets), in_median_bucket), ["day"], "price"
    )
    sentinel = F.when(F.col("band") < F.col("middle"), -math.inf).otherwise(math.inf)
    tails = (
        profile.attach(priced, median_buckets)
        .filter("band != middle")
        .groupBy("day", sentinel)
    )
    bins = materialize(exact_bins.union(tails.sum("weight")))
    medians = lower_quantiles(
        bins, GroupProfile.measure(bins, ["day"]), "price", median=0.5
    )

    priced_count = sum_where(F.isnotnull("band"), F.col("weight"))
    totals = buckets.groupBy("day").agg(
        priced_count.alias("priced"),
        sum_where(F.isnull("band"), F.col("weight")).alias("unpriced"),
        F.try_divide(F.sum("total"), priced_count).alias("mean"),
    )
    return totals.join(medians.drop("weight"), "day", "left")


def _daily_price_buckets(spans: DataFrame) -> DataFrame:
    """Return the span count (`weight`) and price sum (`total`) per day and non-empty bucket."""
    window = Window.partitionBy("band").orderBy("since")
    return (
        spans.selectExpr(
            "*", "stack(2, first_day, 1, last_day + 1, -1) AS (since, step)"
        )
        .groupBy("band", "since")
        .agg(F.sum("step").alias("step"), F.expr("sum(step * price) AS gain"))
        .select(
            "band",
            "since",
            F.lead("since").over(window).alias("until"),
            F.sum("step").over(window).alias("weight"),
            F.sum("gain").over(window).alias("total"),
        )
        .filter("weight > 0")
        .selectExpr(
            "explode(sequence(since, until - 1)) AS day", "band", "weight", "total"
        )
    )
