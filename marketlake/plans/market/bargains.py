"""Find apartments that are cheap relative to their predicted price or their own peak price."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_finite
from marketlake.kinds import APARTMENTS
from marketlake.operators.ranking import global_top_n, with_global_rank
from marketlake.plans.daily.dimension import read_active_listings
from marketlake.plans.daily.job import DailyTables
from marketlake.sources.reports import row_counts, write_report
from marketlake.sources.scratch import new_scratch_path
from marketlake.sources.tables import read_table

DETAILS_URL = "https://listings.example/details/"

TOP_PRICE_CUT_COUNT = 100


def rank_by_ratio(
    active_listings: DataFrame, predictions: DataFrame, details_url: str = DETAILS_URL
) -> DataFrame:
    """Join apartments to their current predictions and rank by asking-to-predicted price ratio.

    `active_listings` must have `slug`, `square` and `sqm_price`. A null, zero or non-finite
    prediction gives a null ratio, which sorts last.
    """
    predicted_price = F.col("predicted_sqm_price")
    current_predictions = predictions.filter("is_current").selectExpr(
        "slug", "sqm_price AS predicted_sqm_price"
    )
    joined = current_predictions.join(active_listings, "slug").select(
        "slug",
        F.concat(F.lit(details_url), "slug").alias("url"),
        "square",
        F.col("sqm_price").alias("fact_sqm_price"),
        predicted_price,
        F.when(
            is_finite(predicted_price), F.try_divide("sqm_price", predicted_price)
        ).alias("ratio"),
    )
    return with_global_rank(
        joined,
        [F.asc_nulls_last("ratio"), "slug", predicted_price.asc_nulls_last()],
        "rank",
    )


def read_published_listings(tables: DailyTables) -> DataFrame:
    """Join the published dimension table to current prices, as input for `rank_by_ratio`."""
    prices = tables.prices.current().select("slug", tables.kind.unit_price)
    return tables.dimension.read().join(prices, "slug")


def largest_price_cuts(
    versions: DataFrame, top_n: int = TOP_PRICE_CUT_COUNT
) -> DataFrame:
    """Return the active apartments with the largest percentage drop from their peak `sqm_price`."""
    newest_then_lowest = F.struct(
        "effective_from", (-F.col("sqm_price")).alias("negated")
    )
    current_price = -F.max(F.when(F.col("is_current"), newest_then_lowest))["negated"]
    price_cut_at = F.when(F.col("sqm_price_change") < 0, F.col("effective_from"))
    price_drops = (
        versions.filter("sqm_price > 0")
        .groupBy("slug")
        .agg(
            F.max("sqm_price").alias("peak_price"),
            current_price.alias("current_price"),
            ((F.max("sqm_price") - current_price) / F.max("sqm_price") * 100).alias(
                "drop_pct"
            ),
            F.count_distinct(price_cut_at).cast("int").alias("cuts"),
        )
        .filter("drop_pct > 0")
    )
    ranked = global_top_n(
        price_drops, [F.round("drop_pct", 6).desc(), "slug"], top_n, "rank"
    )
    return ranked.select("rank", *price_drops.columns)


def asking_vs_predicted(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Return active apartments and their URLs, ranked by ascending asking-to-predicted ratio."""
    table_names = (APARTMENTS.listings_table, "model_replies", "predicted_prices")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    active_listings = read_active_listings(spark, data_dir, APARTMENTS, day=day)
    write_report(
        spark,
        new_scratch_path(spark, "bargains"),
        row_counts(**tables, on_offer=active_listings),
    )
    return rank_by_ratio(active_listings, tables["predicted_prices"])


def price_cut_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 apartments with the largest price drops in the stored history."""
    return largest_price_cuts(
        read_table(spark, data_dir, APARTMENTS.stored_prices_table)
    )
