"""Join implausibly priced apartment rows to the text model's replies as both streams arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.times import MICROS_PER_HOUR
from marketlake.kinds import APARTMENTS
from marketlake.operators.anomalies import is_outside
from marketlake.plans.cleaning.listings import flatten
from marketlake.sources.scratch import new_scratch_path
from marketlake.streaming.runner import RecomputingMaintainer

MAX_HOURS_APART = 24


class ReplyMatchMaintainer(RecomputingMaintainer):
    """Maintains a left join of price anomalies to replies, with nulls until a reply matches.

    A stream-stream outer join only emits an unmatched row after the watermark has passed it.
    Both sides share a slug and date, so this job instead recomputes the join for each batch's keys.
    """

    inputs = (APARTMENTS.listings_table, "model_replies")

    def prepare(self, apartments: DataFrame, replies: DataFrame) -> DataFrame:
        """Union price anomalies (with a `row_id`) and replies (with a `reply_id`) into one stream."""
        anomalies = (
            flatten(apartments, APARTMENTS)
            .filter("slug IS NOT NULL AND m2_price > 0")
            .filter(is_outside("m2_price", APARTMENTS.plausible_prices))
            .select("snapshot_date", "slug", "row_id", "m2_price", "landed_at")
        )
        apartment_replies = replies.filter(
            (F.col("kind") == APARTMENTS.name) & F.isnotnull("reply")
        ).select("snapshot_date", "slug", "reply_id", "replied_at")
        return anomalies.unionByName(apartment_replies, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        log, batch_days = self.log_arrivals(batch, batch_id)
        scope = self.scope(batch)
        events = scope(log.read(batch_days))
        anomalies = (
            events.filter("row_id IS NOT NULL")
            .drop("reply_id", "replied_at")
            .distinct()
        )
        replies = events.filter("reply_id IS NOT NULL").selectExpr(
            "snapshot_date AS asked_on", "slug AS asked_about", "reply_id", "replied_at"
        )
        gap_micros = F.abs(F.unix_micros("replied_at") - F.unix_micros("landed_at"))
        keys_match = F.expr("snapshot_date = asked_on AND slug = asked_about")
        matches = anomalies.join(
            replies,
            keys_match & (gap_micros <= MAX_HOURS_APART * MICROS_PER_HOUR),
            "left",
        ).select(
            "row_id", "reply_id", "slug", "snapshot_date", "m2_price", "replied_at"
        )
        self.result().revise(matches, batch_days, scope)


def stream_reply_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both tables and return each apartment price anomaly with any replies within 24 hours."""
    return ReplyMatchMaintainer(
        spark, data_dir, new_scratch_path(spark, "reply-matches")
    ).catch_up()
