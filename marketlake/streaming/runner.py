"""Base classes for streaming jobs: startup, checkpoint recovery and idempotent batch replay."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlake.sources.tables import read_table, stream_table
from marketlake.sources.versioned import VersionedTable
from marketlake.streaming.changes import (
    ChangeTable,
    Scope,
    everything,
    batch_slug_scope,
)


class StreamJob(ABC):
    """A job that streams files from `data_dir` and writes all its output under `output_dir`."""

    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir

    @abstractmethod
    def prepare(self, *tables: DataFrame) -> DataFrame:
        """Apply the job's stateless, row-level transformations to the `inputs` tables."""

    @abstractmethod
    def writer(self, prepared: DataFrame) -> DataStreamWriter:
        """Configure the sink for the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(
        self, trigger_interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a `trigger_interval`, it stops once caught up."""
        streams = [
            stream_table(self.spark, self.data_dir, name, files_per_batch)
            for name in self.inputs
        ]
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.writer(self.prepare(*streams))
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available input and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.read()


class TableMaintainer(StreamJob):
    """A job that updates the `result` table and any state tables on each micro-batch.

    Spark's checkpointing delivers each batch at least once, and `apply` must be idempotent.
    Together, these prevent data loss and duplicates after a restart.
    """

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    def writer(self, prepared: DataFrame) -> DataStreamWriter:
        return prepared.writeStream.foreachBatch(self.apply)

    def read(self) -> DataFrame:
        return self.table("result").read()

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available input. If there is none yet, an empty batch creates the tables."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        if not self.table("result").exists:
            tables = [
                read_table(self.spark, self.data_dir, name) for name in self.inputs
            ]
            self.apply(self.prepare(*tables).limit(0), -1)
        return self.read()

    def table(self, name: str) -> VersionedTable:
        """Open the named table in the job's output directory."""
        return VersionedTable(self.spark, f"{self.output_dir}/{name}")


class RecomputingMaintainer(TableMaintainer):
    """A maintainer that recomputes the rows affected by a batch's listings and writes the diff.

    Attributes:
        filed_under: The SQL expression for a result row's partition date.
    """

    filed_under = "snapshot_date"

    def result(self) -> ChangeTable:
        """Open the result as a changelog table."""
        return ChangeTable(self.table("result"), F.expr(self.filed_under))

    def read(self) -> DataFrame:
        return self.result().read()

    def scope(self, batch: DataFrame) -> Scope:
        """Return a scope for the batch's listings. No filtering is needed until a result exists."""
        return batch_slug_scope(batch) if self.table("result").exists else everything

    def log_arrivals(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[VersionedTable, list[str]]:
        """Idempotently append a batch to a date-partitioned log. Return the log and batch dates."""
        log = self.table("arrivals")
        if log.notes.get("batch_id") != batch_id:
            rebalanced = batch.hint("rebalance", "snapshot_date")
            log.append(rebalanced, F.col("snapshot_date"), notes={"batch_id": batch_id})
        return log, log.newest_parts
