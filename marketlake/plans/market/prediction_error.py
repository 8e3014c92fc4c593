"""Evaluate past predictions against the asking prices in effect at the same time.

Each pair of an asking price version and a prediction for the same slug is weighted by its overlap
duration and attributed to the month in which the overlap starts. Most slugs have few pairs and use
a join. Skewed slugs get the same totals from a sweep-line algorithm that never materializes pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_finite
from marketlake.functions.times import (
    MICROS_PER_DAY,
    end_micros,
    epoch_day,
    start_micros,
)
from marketlake.kinds import APARTMENTS
from marketlake.operators.groups import GroupProfile, split_by_group_size
from marketlake.operators.intervals import overlap_totals
from marketlake.session import MAX_PAIRED_VERSIONS, get_size_limit
from marketlake.sources.scratch import materialize
from marketlake.sources.tables import read_table


def monthly_error(asking: DataFrame, predicted: DataFrame) -> DataFrame:
    """Compute monthly pair and slug counts, overlap days, MAPE and mean asking-to-predicted ratio.

    Overlaps are truncated at the latest start time in the asking history, where the data ends.
    """
    (cutoff_micros,) = asking.agg(
        F.coalesce(F.max(start_micros()), F.lit(0))
    ).collect()[0]
    versions = _intervals(asking, True, cutoff_micros).union(
        _intervals(predicted, False, cutoff_micros)
    )
    skew_threshold = get_size_limit(asking.sparkSession, MAX_PAIRED_VERSIONS)
    non_skewed, skewed = split_by_group_size(versions, ["slug"], skew_threshold)
    totals = _totals_by_join(non_skewed.repartition("slug").distinct())
    if skewed is not None:
        totals = totals.unionByName(
            _totals_by_sweep_line(materialize(skewed.distinct()))
        )
    return (
        totals.filter("pairs > 0")
        .groupBy("month")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.count("*").alias("slugs"),
            (F.sum("length") / MICROS_PER_DAY).alias("overlap_days"),
            F.expr("100 * sum(error) / sum(length) AS mape"),
            F.expr("sum(ratio) / sum(length) AS mean_ratio"),
        )
    )


def prediction_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the external model's monthly error against the stored apartment prices."""
    asking = read_table(spark, data_dir, APARTMENTS.stored_prices_table)
    return monthly_error(asking, read_table(spark, data_dir, "predicted_prices"))


def _intervals(versions: DataFrame, is_asking: bool, cutoff_micros: int) -> DataFrame:
    """Convert valid price versions to intervals truncated at the cutoff.

    `effective_to` is retained so that versions differing only after the cutoff stay distinct.
    """
    return versions.select(
        "slug",
        "effective_to",
        F.lit(is_asking).alias("is_asking"),
        F.col("sqm_price").alias("price"),
        start_micros().alias("start"),
        F.least(end_micros(), F.lit(cutoff_micros)).alias("end"),
    ).filter(
        F.expr("slug IS NOT NULL AND price > 0 AND start < end")
        & is_finite(F.col("price"))
    )


def _month(micros: Column) -> Column:
    return F.trunc(F.date_from_unix_date(epoch_day(micros)), "month")


def _totals_by_join(versions: DataFrame) -> DataFrame:
    """Aggregate `pairs`, `length` and length-weighted `error` and `ratio` per slug and month."""
    overlap_start = F.greatest("asked.start", "guess.start")
    overlap_length = (F.least("asked.end", "guess.end") - overlap_start).cast("double")
    return (
        versions.filter("is_asking")
        .alias("asked")
        .join(versions.filter("NOT is_asking").alias("guess"), "slug")
        .filter(overlap_length > 0)
        .groupBy("slug", _month(overlap_start).alias("month"))
        .agg(
            F.count("*").alias("pairs"),
            F.sum(overlap_length).alias("length"),
            F.sum(
                overlap_length * F.expr("abs(guess.price - asked.price) / asked.price")
            ).alias("error"),
            F.sum(overlap_length * F.expr("asked.price / guess.price")).alias("ratio"),
        )
    )


def _totals_by_sweep_line(versions: DataFrame) -> DataFrame:
    """Compute the same totals as `_totals_by_join` with a sweep line, in O(n log n) time.

    A price ratio is a product of one factor from each side, so a sweep can sum it. The same holds
    for the error, predicted/asking - 1, once its sign is known. For two different prices, the most
    significant bit at which their ranks differ determines which is higher, and hence the sign.
    """
    ranks = _price_ranks(versions)
    (max_rank,) = ranks.agg(F.max("rank")).collect()[0]
    layers = _monthly_layers(versions.join(ranks, ["slug", "price"]))
    layer_keys = ["slug", "month", "of_old_asks"]

    ratios = layers.withColumn("factor", F.expr("if(is_left, price, 1 / price)"))
    errors = layers.selectExpr(
        "*", f"explode(sequence(0, {max_rank.bit_length()})) AS bit"
    )
    errors = errors.selectExpr(
        "*",
        "if(is_left, 1 / price, price) AS factor",
        "shiftright(rank, bit + 1) AS higher_bits",
        "if(is_left = (getbit(rank, bit) = 0), 1, -1) AS error_sign",
    )
    ratio_totals = (
        overlap_totals(ratios, layer_keys)
        .groupBy("slug", "month")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum("length").alias("length"),
            F.sum("weighted").alias("ratio"),
        )
    )
    error_totals = (
        overlap_totals(errors, [*layer_keys, "bit", "higher_bits", "error_sign"])
        .groupBy("slug", "month")
        .agg(F.expr("sum(error_sign * (weighted - length)) AS error"))
    )
    return ratio_totals.join(error_totals, ["slug", "month"])


def _price_ranks(versions: DataFrame) -> DataFrame:
    prices = versions.select("slug", "price").distinct()
    return materialize(
        GroupProfile.measure(prices, ["slug"]).sum_before(
            prices, "price", rank=F.lit(1)
        )
    )


def _monthly_layers(versions: DataFrame) -> DataFrame:
    """Replicate versions into two layers per `month`, covering the overlaps that start that month.

    One layer pairs asking prices that start in the month with all predictions. The other pairs
    older asking prices with only the predictions that start in the month.
    """
    first_month = _month(F.col("start"))
    max_month_offset = F.months_between(_month(F.col("end") - 1), first_month).cast(
        "int"
    )
    layers_expr = (
        "if(is_left, array(age > 0), if(age > 0, array(false), array(false, true)))"
    )
    return (
        versions.withColumnRenamed("is_asking", "is_left")
        .withColumn("age", F.explode(F.sequence(F.lit(0), max_month_offset)))
        .withColumn("month", F.add_months(first_month, "age"))
        .withColumn("of_old_asks", F.explode(F.expr(layers_expr)))
    )
