"""Raise an alert when an apartment's unit price falls sharply from its last known value."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import APARTMENTS
from marketlake.operators.snapshots import snapshot_days
from marketlake.plans.cleaning.listings import (
    flatten,
    is_plausible_price,
    deduplicate_for_timelines,
)
from marketlake.sources.scratch import cached, new_scratch_path
from marketlake.streaming.changes import ChangeTable
from marketlake.streaming.runner import RecomputingMaintainer

MIN_CUT_PERCENT = 5

_SLUG_WINDOW = "OVER (PARTITION BY slug ORDER BY snapshot_date)"
_PRICED_DATE_EXPR = "if(price IS NULL, NULL, snapshot_date)"


class PriceCutMaintainer(RecomputingMaintainer):
    """Maintains price cut alerts, retracting those invalidated by late or superseding rows.

    The state holds one deduplicated row per slug and date, partitioned by the last date that can
    depend on it: for a plausible price, the date of the slug's next one. Partitions from a batch's
    earliest date onward therefore suffice to recompute alerts from that date, however old the
    previous price is.
    """

    inputs = (APARTMENTS.listings_table,)

    def prepare(self, apartments: DataFrame) -> DataFrame:
        """Set implausible prices to null but keep their rows, which can still supersede others."""
        price = F.when(is_plausible_price(F.col("m2_price")), F.col("m2_price")).alias(
            "price"
        )
        listings = flatten(apartments.filter("slug IS NOT NULL"), APARTMENTS)
        return listings.select("snapshot_date", "slug", "row_id", price)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state = ChangeTable(self.table("observations"), F.col("needed_until"))
        with cached(batch):
            start_day = min(snapshot_days(batch), default=date.max).isoformat()
            affected_parts = state.parts_from(start_day)
            scope = self.scope(batch)
            df = batch
            if affected_parts:
                df = df.unionByName(
                    state.read(affected_parts, scope).drop("needed_until")
                )
            state.revise(
                _with_needed_until(deduplicate_for_timelines(df)), affected_parts, scope
            )
        observations = state.read(state.parts_from(start_day), scope)
        alerts = self.result()
        updated_alerts = _build_alerts(observations).filter(
            F.col("snapshot_date") >= start_day
        )
        alerts.revise(updated_alerts, alerts.parts_from(start_day), scope)


def stream_price_cut_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all apartment rows and return the price cuts of at least 5%."""
    return PriceCutMaintainer(
        spark, data_dir, new_scratch_path(spark, "price-cuts")
    ).catch_up()


def _with_needed_until(df: DataFrame) -> DataFrame:
    next_priced_date = F.expr(f"lead({_PRICED_DATE_EXPR}) IGNORE NULLS {_SLUG_WINDOW}")
    needed_until = F.nvl2(
        "price", F.coalesce(next_priced_date, F.lit(date.max)), "snapshot_date"
    )
    return df.withColumn("needed_until", needed_until)


def _build_alerts(observations: DataFrame) -> DataFrame:
    with_previous = observations.selectExpr(
        "*",
        f"lag({_PRICED_DATE_EXPR}) IGNORE NULLS {_SLUG_WINDOW} AS previous_date",
        f"lag(price) IGNORE NULLS {_SLUG_WINDOW} AS old_price",
    )
    return with_previous.filter(
        f"100 * price <= {100 - MIN_CUT_PERCENT} * old_price"
    ).selectExpr(
        "slug",
        "snapshot_date",
        "previous_date",
        "old_price",
        "price AS new_price",
        "(old_price - price) / old_price * 100 AS cut_pct",
    )
