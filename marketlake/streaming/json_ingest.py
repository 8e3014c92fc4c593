"""Parse a stream of raw responses into listing records and quarantine failed fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marketlake.functions import strict_json
from marketlake.kinds import KINDS
from marketlake.plans.ingest.responses import parse_fetches, explode_fetches
from marketlake.plans.ingest.typed import usd_number
from marketlake.sources.scratch import new_scratch_path
from marketlake.sources.tables import read_table, repartition_if_small
from marketlake.streaming.runner import StreamJob

_SOURCE_COLUMNS = ("fetch_id", "position", "kind", "fetched_at")
_LISTING_SCHEMA = ", ".join(
    f"{name} variant" for name in ("slug", "prices", *(k.area for k in KINDS))
)
_OUTPUT_SCHEMA = """
    fetch_id bigint, position int, kind string, fetched_at timestamp, slug string,
    price_usd double, area double, problem string, text string, outcome string"""


class JsonIngest(StreamJob):
    """Appends valid records and quarantined fetches to two partitions of one file sink.

    The job is stateless. Each response body is parsed once, and Spark commits both partitions
    with the micro-batch, giving exactly-once output.
    """

    inputs = ("search_responses",)

    def prepare(self, responses: DataFrame) -> DataFrame:
        static_df = read_table(self.spark, self.data_dir, *self.inputs)
        is_valid = F.isnull("problem")
        listing = F.col("listing")
        area_exprs = [
            F.when(F.col("kind") == kind.name, listing[kind.area]) for kind in KINDS
        ]
        return (
            explode_fetches(
                parse_fetches(repartition_if_small(responses, "fetch_id", static_df))
            )
            .withColumn(
                "listing",
                strict_json.parse(F.when(is_valid, F.col("text")), _LISTING_SCHEMA),
            )
            .select(
                *_SOURCE_COLUMNS,
                strict_json.as_string(listing["slug"]).alias("slug"),
                usd_number(listing["prices"], "price").alias("price_usd"),
                strict_json.as_number(F.coalesce(*area_exprs)).alias("area"),
                "problem",
                F.when(~is_valid, F.col("text")).alias("text"),
                F.when(is_valid, "record").otherwise("quarantine").alias("outcome"),
            )
        )

    def writer(self, prepared: DataFrame) -> DataStreamWriter:
        stream_writer = prepared.writeStream.format("parquet").partitionBy("outcome")
        return stream_writer.option("path", f"{self.output_dir}/rows")

    def read(self) -> DataFrame:
        """Return one row per listing per successful fetch."""
        return self._written("record").select(
            *_SOURCE_COLUMNS, "slug", "price_usd", "area"
        )

    def read_quarantine(self) -> DataFrame:
        """Return failed fetches and non-listing elements, with their `problem` and `text`."""
        return self._written("quarantine").select(*_SOURCE_COLUMNS, "problem", "text")

    def _written(self, outcome: str) -> DataFrame:
        df = self.spark.read.schema(_OUTPUT_SCHEMA).parquet(f"{self.output_dir}/rows")
        return df.filter(F.col("outcome") == outcome)


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all recorded responses and return the listing records."""
    return JsonIngest(
        spark, data_dir, new_scratch_path(spark, "json-stream")
    ).catch_up()
