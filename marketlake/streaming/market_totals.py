"""Maintain daily totals per micro-district from a stream of new, duplicate and superseding rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import APARTMENTS
from marketlake.plans.cleaning.listings import (
    filter_plausible_computed_prices,
    deduplicate_daily_listings,
    flatten,
)
from marketlake.sources.scratch import broadcast_if_small, new_scratch_path
from marketlake.streaming.changes import everything, batch_slug_scope
from marketlake.streaming.runner import RecomputingMaintainer

_GROUP = ("snapshot_date", "micro_district")


class MarketTotalsMaintainer(RecomputingMaintainer):
    """Re-aggregates the groups a batch's listings enter or leave, avoiding floating-point drift."""

    inputs = (APARTMENTS.listings_table,)

    def prepare(self, apartments: DataFrame) -> DataFrame:
        """Flatten listings, keeping invalid rows because they retract the rows they supersede."""
        return flatten(apartments.filter("slug IS NOT NULL"), APARTMENTS).select(
            "snapshot_date", "slug", "row_id", "micro_district", "price_usd", "square"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        log, batch_days = self.log_arrivals(batch, batch_id)
        listings = log.read(batch_days)
        totals = self.result()
        scope = everything
        if totals.table.exists:
            affected_groups = broadcast_if_small(
                batch_slug_scope(batch)(listings).select(*_GROUP).distinct()
            )
            scope = partial(_filter_by_keys, affected_groups)
            listings = _filter_by_keys(
                broadcast_if_small(scope(listings).select("snapshot_date", "slug")),
                listings,
            )
        updated_totals = (
            scope(
                filter_plausible_computed_prices(deduplicate_daily_listings(listings))
            )
            .filter("micro_district IS NOT NULL")
            .groupBy(*_GROUP)
            .agg(
                F.count("*").alias("listings"),
                F.sum("price_usd").alias("total_price"),
                F.sum("square").alias("total_area"),
            )
        )
        totals.revise(updated_totals, batch_days, scope)


def stream_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all apartment rows and return the daily totals per micro-district."""
    return MarketTotalsMaintainer(
        spark, data_dir, new_scratch_path(spark, "market-totals")
    ).catch_up()


def _filter_by_keys(keys: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.join(keys, keys.columns, "left_semi")
