"""Backtest the asking-to-predicted price ranking against subsequent listing outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_finite
from marketlake.kinds import APARTMENTS
from marketlake.operators.groups import GroupProfile
from marketlake.operators.spans import version_start_day_range, resolve_price_spans
from marketlake.sources.scratch import broadcast_if_small, materialize
from marketlake.sources.tables import read_table

OUTCOME_DAYS = 14

# Each ratio bucket is 0.1% wide. Ratios are clamped between the limit and its inverse, which bounds
# the number of buckets per day. Neither constant affects the results.
_BUCKETS_PER_LOG_UNIT = 1_000
_RATIO_LIMIT = 1e9


def outcomes_by_decile(
    asking: DataFrame, predicted: DataFrame, outcome_days: int = OUTCOME_DAYS
) -> DataFrame:
    """Count delistings, price cuts and price increases after `outcome_days`, per day and decile.

    Each day, listings with a positive asking price and a valid prediction at noon are ranked by
    ascending ratio, then by slug. The deciles are exact, and no task has to hold a whole day.

    Listings are pre-aggregated into narrow ratio buckets before the shuffle. Only listings in
    buckets on a decile boundary (at most ten buckets a day) are shuffled and ranked individually.
    """
    listings = _bucket_by_ratio(
        materialize(_ratios_and_outcomes(asking, predicted, outcome_days))
    )
    listing_count, *outcome_counts = (
        F.sum(name).alias(name) for name in ("listings", "gone", "cut", "raised")
    )
    buckets = materialize(
        _rank_buckets(
            listings.groupBy("day", "band").agg(listing_count, *outcome_counts)
        )
    )

    is_decile_boundary = _decile("rank + listings") > _decile("rank")
    return (
        _rank_listings(listings, buckets.filter(is_decile_boundary))
        # Interior buckets need no ratio: a decile's maximum is in its upper boundary bucket.
        .unionByName(buckets.filter(~is_decile_boundary), allowMissingColumns=True)
        .groupBy("day", _decile("rank").alias("decile"))
        .agg(listing_count, F.max("ratio").alias("max_ratio"), *outcome_counts)
        .withColumn("day", F.date_from_unix_date("day"))
    )


def bargain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two-week delistings and price cuts for underpriced and overpriced apartments."""
    asking = read_table(spark, data_dir, APARTMENTS.stored_prices_table)
    return outcomes_by_decile(asking, read_table(spark, data_dir, "predicted_prices"))


def _ratios_and_outcomes(
    asking: DataFrame, predicted: DataFrame, outcome_days: int
) -> DataFrame:
    """Return the `ratio`, the `asked` price and the `later` price (if any) per slug and day.

    Spans are shuffled before they are exploded into daily rows.
    """
    history_days = version_start_day_range(asking)
    price = F.col("sqm_price")
    backtest_days = range(history_days.start, history_days.stop - outcome_days)
    valid_predictions = predicted.filter((price > 0) & is_finite(price))
    asking_spans = resolve_price_spans(asking, "sqm_price", history_days).filter(
        "price > 0"
    )
    spans = asking_spans.selectExpr(
        "*", f"stack(2, 'asked', 0, 'later', {outcome_days}) AS (role, lag)"
    ).union(
        resolve_price_spans(valid_predictions, "sqm_price", backtest_days).selectExpr(
            "*", "'predicted'", "0"
        )
    )
    first_day = F.greatest(
        F.col("first_day") - F.col("lag"), F.lit(backtest_days.start)
    )
    last_day = F.least(F.col("last_day") - F.col("lag"), F.lit(backtest_days.stop - 1))

    def pivot_price(role: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col("price"))).alias(role)

    return (
        spans.filter(first_day <= last_day)
        .repartition("slug")
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .groupBy("slug", "day")
        .agg(*map(pivot_price, ("asked", "later", "predicted")))
        .selectExpr("day", "slug", "asked / predicted AS ratio", "asked", "later")
        .filter("ratio IS NOT NULL")
    )


def _bucket_by_ratio(ratios: DataFrame) -> DataFrame:
    """Assign each listing a bucket (`band`), non-decreasing in its ratio, and 0/1 outcome flags."""
    clamped = F.least(F.greatest("ratio", F.lit(1 / _RATIO_LIMIT)), F.lit(_RATIO_LIMIT))
    return ratios.withColumn(
        "band", F.floor(F.log(clamped) * _BUCKETS_PER_LOG_UNIT)
    ).selectExpr(
        "day",
        "band",
        "ratio",
        "slug",
        "1 AS listings",
        "if(later IS NULL, 1, 0) AS gone",
        "if(later < asked, 1, 0) AS cut",
        "if(later > asked, 1, 0) AS raised",
    )


def _rank_buckets(buckets: DataFrame) -> DataFrame:
    """Add the `rank` of each bucket's first listing and the day's listing count (`ranked`)."""
    day_groups = GroupProfile(("day",))
    with_totals = day_groups.with_totals(buckets, ranked=F.sum("listings"))
    return day_groups.sum_before(with_totals, "band", rank=F.col("listings"))


def _rank_listings(listings: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the listings in the given ranked buckets, each with its `rank` within the day."""
    join_keys = ["day", "band"]
    bucket_offsets = broadcast_if_small(buckets.select(*join_keys, "rank", "ranked"))
    matched = materialize(listings.join(bucket_offsets, join_keys))
    with_sort_key = matched.withColumn("place", F.struct("ratio", "slug"))
    with_local_rank = GroupProfile.measure(matched, join_keys).sum_before(
        with_sort_key, "place", ahead=F.lit(1)
    )
    return with_local_rank.withColumn("rank", F.col("rank") + F.col("ahead")).drop(
        "place", "ahead"
    )


def _decile(rank_expr: str) -> Column:
    return F.expr(f"int(10 * ({rank_expr}) DIV ranked + 1)")
