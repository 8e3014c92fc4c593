"""Flag incoming apartment rows priced well below the prediction in effect when they landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_finite
from marketlake.functions.times import end_micros, start_micros
from marketlake.kinds import APARTMENTS
from marketlake.operators.intervals import IntervalIndex
from marketlake.operators.snapshots import snapshot_days
from marketlake.plans.cleaning.listings import filter_plausible_quoted_prices, flatten
from marketlake.sources.scratch import materialize, new_scratch_path
from marketlake.sources.tables import read_table
from marketlake.streaming.runner import TableMaintainer

BARGAIN_RATIO = 0.8


class BargainAlertWriter(TableMaintainer):
    """Appends at most one alert per `row_id`, using predictions indexed at startup.

    Duplicate rows share a snapshot date, so deduplication only reads that date's existing alerts.
    """

    inputs = (APARTMENTS.listings_table,)

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str):
        super().__init__(spark, data_dir, output_dir)
        predictions = read_table(spark, data_dir, "predicted_prices")
        price = F.col("sqm_price")
        valid_predictions = predictions.filter(
            F.isnotnull("slug") & (price > 0) & is_finite(price)
        ).select(
            "slug",
            start_micros().alias("start"),
            end_micros().alias("end"),
            price.alias("value"),
        )
        self._predictions = IntervalIndex(valid_predictions, "slug")

    def prepare(self, apartments: DataFrame) -> DataFrame:
        """Filter to bargain candidates: rows with a slug and a plausible price."""
        candidates = filter_plausible_quoted_prices(
            flatten(apartments, APARTMENTS).filter("slug IS NOT NULL")
        )
        return candidates.select(
            "snapshot_date", "row_id", "slug", "landed_at", "m2_price"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        table = self.table("result")
        alerts = (
            self._predictions.lookup(
                batch.withColumn("at", F.unix_micros("landed_at")), "at"
            )
            .selectExpr(
                *batch.columns,
                "value AS predicted_sqm_price",
                "m2_price / value AS ratio",
            )
            .filter(F.col("ratio") < BARGAIN_RATIO)
            .dropDuplicates(["row_id"])
        )
        if table.exists:
            alerts = materialize(alerts)
            existing_alerts = table.read(
                day.isoformat() for day in snapshot_days(alerts)
            )
            alerts = alerts.join(existing_alerts, "row_id", "left_anti")
        table.append(alerts, F.col("snapshot_date"))

    def read(self) -> DataFrame:
        return super().read().drop("snapshot_date")


def stream_bargain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all apartment rows and return those more than 20% below their predicted price."""
    return BargainAlertWriter(
        spark, data_dir, new_scratch_path(spark, "bargains")
    ).catch_up()
