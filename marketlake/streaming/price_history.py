"""Maintain the apartment price history as a streaming alternative to the nightly batch job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.kinds import APARTMENTS
from marketlake.operators.history import apply_runs, open_versions_before_runs
from marketlake.plans.cleaning.listings import (
    filter_plausible_computed_prices,
    flatten,
    deduplicate_for_timelines,
)
from marketlake.plans.daily.job import price_spec
from marketlake.sources.scratch import new_scratch_path
from marketlake.streaming.changes import everything
from marketlake.streaming.runner import RecomputingMaintainer


class PriceHistoryMaintainer(RecomputingMaintainer):
    """Rolls a batch's listings back to its earliest date and replays the daily runs from there.

    The first row for a new date adds a run, which affects every listing. Versions are partitioned
    by their `effective_to` date.
    """

    inputs = (APARTMENTS.listings_table,)
    filed_under = f"""coalesce(
        date_from_unix_date(int(unix_seconds(effective_to) DIV 86400)), DATE '{date.max}')"""

    def prepare(self, apartments: DataFrame) -> DataFrame:
        """Flatten listings, keeping null slugs because any row marks its date as a run date."""
        listings = flatten(apartments, APARTMENTS)
        return listings.select("snapshot_date", "slug", "row_id", "price_usd", "square")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        log, batch_days = self.log_arrivals(batch, batch_id)
        history = self.result()
        start_day = min(batch_days, default=date.max.isoformat())
        scope = (
            self.scope(batch)
            if history.table.notes.get("runs") == log.parts
            else everything
        )
        log_parts = [day for day in log.parts if day >= start_day]
        history_parts = history.parts_from(start_day)
        replay_days = [date.fromisoformat(day) for day in log_parts]
        open_versions = (
            open_versions_before_runs(history.read(history_parts, scope), replay_days)
            if history_parts
            else None
        )
        prices = filter_plausible_computed_prices(
            deduplicate_for_timelines(scope(log.read(log_parts)))
        )
        versions = apply_runs(
            prices, replay_days, price_spec(APARTMENTS), open_versions
        )
        history.revise(versions, history_parts, scope, notes={"runs": log.parts})


def stream_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshot rows and return the apartment price history."""
    return PriceHistoryMaintainer(
        spark, data_dir, new_scratch_path(spark, "price-history")
    ).catch_up()
