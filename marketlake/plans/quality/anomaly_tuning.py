"""Reports for tuning anomaly detection: baselines, parameter sweeps and iterative trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import sum_where
from marketlake.kinds import APARTMENTS, PLOTS, ListingKind
from marketlake.operators.anomalies import (
    DEFAULT_RULE,
    MedianRule,
    approximate_baselines,
    filter_comparable_rows,
    exact_baselines,
    is_outside,
)
from marketlake.operators.groups import GroupProfile
from marketlake.operators.quantiles import histogram
from marketlake.operators.trimming import find_outliers_iteratively
from marketlake.plans.cleaning.listings import deduplicate_daily_listings, read_listings
from marketlake.plans.cleaning.normalize import normalize, peer_keys
from marketlake.sources.scratch import materialize

SWEPT_RULES = tuple(
    MedianRule(mad_k, min_group_size)
    for mad_k in (2.0, 2.5, 3.0, 4.0, 5.0)
    for min_group_size in (8, 30)
)

# Keeps the median's rank error within 1 in 10,000, with headroom for error from merging sketches.
SKETCH_ACCURACY = 25_000


def sweep_rules(
    normalized: DataFrame, kind: ListingKind, rules: Sequence[MedianRule] = SWEPT_RULES
) -> DataFrame:
    """Count the listings that each rule would flag per day.

    The listings are scanned once to build a price histogram, on which all rules are evaluated.
    """
    keys, price_col = peer_keys(kind), kind.unit_price
    price_histogram = materialize(
        normalized.groupBy(*keys, price_col).agg(
            F.count("*").alias("weight"),
            F.count_if("has_description").alias("described"),
        )
    )
    group_profile = GroupProfile.measure(price_histogram, keys)
    baselines = exact_baselines(
        filter_comparable_rows(price_histogram, keys, price_col),
        group_profile,
        price_col,
    )

    def evaluate_rule(rule: MedianRule) -> Column:
        return F.struct(
            F.lit(float(rule.mad_k)).alias("mad_k"),
            F.lit(rule.min_group_size).alias("min_group_size"),
            rule.is_exceeded_by(price_col).alias("above"),
        )

    above_threshold = F.col("above")
    out_of_range = is_outside(price_col, kind.plausible_prices)
    return (
        group_profile.attach(price_histogram, baselines)
        .select("*", F.inline(F.array(*map(evaluate_rule, rules))))
        .groupBy("snapshot_date", "mad_k", "min_group_size")
        .agg(
            F.sum("weight").alias("listings"),
            sum_where(above_threshold | out_of_range, F.col("weight")).alias("flagged"),
            sum_where(above_threshold & ~out_of_range, F.col("weight")).alias(
                "group_only"
            ),
            sum_where(above_threshold | out_of_range, F.col("described")).alias(
                "eligible"
            ),
        )
    )


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged apartments per day under ten settings, to tune the rule to the call budget."""
    normalized = normalize(read_listings(spark, data_dir, APARTMENTS), APARTMENTS)
    return sweep_rules(normalized, APARTMENTS)


def approx_anomaly_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each apartment peer group's log median, spread and threshold using sketches."""
    normalized = normalize(read_listings(spark, data_dir, APARTMENTS), APARTMENTS)
    keys = peer_keys(APARTMENTS)
    return _with_threshold(
        approximate_baselines(normalized, keys, "sqm_price", SKETCH_ACCURACY)
    )


def plot_anomaly_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact log median, spread and anomaly threshold for each peer group of plots."""
    normalized = normalize(read_listings(spark, data_dir, PLOTS), PLOTS)
    keys = peer_keys(PLOTS)
    price_histogram = materialize(
        histogram(
            filter_comparable_rows(normalized, keys, "are_price"), keys, "are_price"
        )
    )
    return _with_threshold(
        exact_baselines(
            price_histogram, GroupProfile.measure(price_histogram, keys), "are_price"
        )
    )


def iterative_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apartments removed by reapplying the median rule until convergence."""
    keys = peer_keys(APARTMENTS)
    listings = deduplicate_daily_listings(read_listings(spark, data_dir, APARTMENTS))
    outliers = find_outliers_iteratively(
        listings.select("slug", *keys, "m2_price"), keys, "m2_price"
    )
    return outliers.select("snapshot_date", "slug", "m2_price", "round")


def _with_threshold(baselines: DataFrame) -> DataFrame:
    with_threshold = baselines.withColumn(
        "threshold_price", F.exp(DEFAULT_RULE.log_threshold())
    )
    return with_threshold.withColumnRenamed("group_size", "listings")
