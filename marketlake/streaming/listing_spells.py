"""Sessionize incoming listing observations into spells (continuous periods on the market)."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import null_as_false
from marketlake.kinds import PLOTS
from marketlake.operators.snapshots import snapshot_days
from marketlake.sources.scratch import cached, new_scratch_path
from marketlake.streaming.runner import RecomputingMaintainer

# Observations up to this many days apart share a session, which tolerates one missed day.
MAX_GAP_DAYS = 2


class ListingSessionizer(RecomputingMaintainer):
    """Maintains listing sessions and their observed `days`, partitioned by `last_seen`.

    A batch recomputes only its listings' sessions that end late enough to be extended or merged.
    The `ended` flag is derived from the latest snapshot date at read time.
    """

    inputs = (PLOTS.listings_table,)
    filed_under = "last_seen"

    def prepare(self, listings: DataFrame) -> DataFrame:
        """Select observations, keeping null slugs because any row can advance the latest date."""
        return listings.select("slug", "snapshot_date")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        sessions = self.result()
        with cached(batch):
            days = snapshot_days(batch)
            scope = self.scope(batch)
            earliest_end = min(days, default=date.max) - timedelta(MAX_GAP_DAYS)
            affected_parts = sessions.parts_from(earliest_end.isoformat())
            observations = batch.filter("slug IS NOT NULL")
            if affected_parts:
                observations = (
                    sessions.read(affected_parts, scope)
                    .select("slug", F.explode("days"))
                    .union(observations)
                )
            known_days = sorted(
                [
                    *map(date.isoformat, days),
                    *sessions.table.notes.get("latest_day", ()),
                ]
            )
            notes = {"latest_day": known_days[-1:]}
            sessions.revise(
                _sessionize(observations.toDF("slug", "day")),
                affected_parts,
                scope,
                notes,
            )

    def read(self) -> DataFrame:
        sessions = self.result()
        latest_day = F.lit(
            max(sessions.table.notes.get("latest_day", ()), default=None)
        ).cast("date")
        has_ended = F.datediff(latest_day, "last_seen") > MAX_GAP_DAYS
        return sessions.read().drop("days").withColumn("ended", has_ended)


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all plot rows and return each listing's sessions."""
    return ListingSessionizer(
        spark, data_dir, new_scratch_path(spark, "spells")
    ).catch_up()


def _sessionize(observations: DataFrame) -> DataFrame:
    seen_days = F.col("seen")
    first_seen = F.col("first_seen")
    last_seen = F.col("last_seen")

    def find_boundary_days(offset: int) -> Column:
        def has_gap(day: Column, index: Column) -> Column:
            return ~null_as_false(
                F.abs(F.datediff(day, F.get(seen_days, index + offset))) <= MAX_GAP_DAYS
            )

        return F.filter(seen_days, has_gap)

    bounds = F.arrays_zip(find_boundary_days(-1), find_boundary_days(1))
    return (
        observations.groupBy("slug")
        .agg(F.sort_array(F.collect_set("day")).alias("seen"))
        .select("*", F.inline(bounds).alias("first_seen", "last_seen"))
        .withColumn(
            "days", F.filter(seen_days, lambda day: day.between(first_seen, last_seen))
        )
        .select(
            "slug", first_seen, last_seen, F.size("days").alias("sightings"), "days"
        )
    )
