"""A persisted SCD Type 2 table whose cost per run is independent of the history's length."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.times import utc_date
from marketlake.operators.history import (
    HistorySpec,
    apply_runs,
    apply_runs_despite_damage,
    open_versions_before_runs,
)
from marketlake.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

# Long backfills are committed in batches of this many runs, so a failure loses only one batch.
RUNS_PER_PASS = 62

_OPEN_PART = "open"
_CLOSED_PART_PREFIX = "closed"


class HistoryTable:
    """An SCD Type 2 table that stores open and closed versions in separate partitions.

    Each run overwrites the single partition of open versions; closed versions are partitioned by
    end date. The merged dates are committed with the data, so a restarted job knows where to
    resume. A table that has never been written is treated as an empty history. `annotate` can add
    derived columns, which are computed per version written rather than per row merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: HistorySpec,
        annotate: Callable[[DataFrame], DataFrame] = lambda versions: versions,
    ):
        self.table = VersionedTable(spark, root)
        self.spec = spec
        self._annotate = annotate

    @property
    def merged_days(self) -> list[date]:
        """The run dates already merged into the history, in ascending order."""
        return [
            date.fromisoformat(day) for day in self.table.notes.get("merged_days", ())
        ]

    @property
    def adopted_until(self) -> date:
        """The last run date of an imported history. Runs on or before it cannot be reprocessed."""
        return date.fromisoformat(
            self.table.notes.get("adopted_until", date.min.isoformat())
        )

    def read(self) -> DataFrame:
        """Read all versions."""
        return self.table.read()

    def current(self) -> DataFrame:
        """Read the open versions without scanning the closed partitions."""
        return self.table.read([_OPEN_PART])

    def load(self, versions: DataFrame, last_run_date: date = date.min) -> None:
        """Initialize the table by importing an external history, which may be inconsistent."""
        if self.table.exists:
            raise FileExistsError(f"{self.table.root} already holds a history.")
        partition = F.when(F.col("is_current"), _OPEN_PART).otherwise(
            _CLOSED_PART_PREFIX
        )
        metadata = {"adopted": True, "adopted_until": last_run_date.isoformat()}
        self.table.replace(versions, partition, metadata)

    def adopt(self, versions: DataFrame) -> None:
        """`load` a history, then reject any run on or before its latest `effective_from` date."""
        (last_run_date,) = versions.agg(F.max(utc_date("effective_from"))).first()
        self.load(versions, last_run_date or date.min)

    def refuse_adopted(self, days: Sequence[date]) -> None:
        """Raise `ValueError` if any of the dates is covered by the imported history."""
        if days and min(days) <= self.adopted_until:
            raise ValueError(
                f"Cannot run {min(days)}: {self.table.root} was adopted up to {self.adopted_until}."
            )

    def pending(self, days: Sequence[date]) -> list[date]:
        """Return the given dates that fall after the last merged date, in ascending order."""
        last_merged = max(self.merged_days, default=date.min)
        for day in sorted(
            {day for day in days if day < last_merged}.difference(self.merged_days)
        ):
            logger.warning(
                "%s has moved past %s; redo it to take it in.", self.table.root, day
            )
        return sorted({day for day in days if day > last_merged})

    def merge(self, snapshots: DataFrame, days: Sequence[date]) -> None:
        """Merge the pending snapshots as if each had been processed on its own date."""
        self.refuse_adopted(days)
        for batch_days in batched(self.pending(days), RUNS_PER_PASS):
            self._apply(
                snapshots, batch_days, self.current() if self.table.exists else None
            )
        if not self.table.exists:
            self._apply(snapshots, [], None)

    def redo(self, snapshots: DataFrame, days: Sequence[date]) -> None:
        """Roll back all runs from the earliest of `days` onward, then merge `days` instead.

        Use this to ingest late-arriving data. Versions closed before that date are neither read
        nor rewritten, and only versions opened by the rolled-back runs are removed.
        """
        self.refuse_adopted(days)
        days = sorted(days)
        if rollback_days := [
            day for day in self.merged_days if days and day >= days[0]
        ]:
            reopened_versions = open_versions_before_runs(
                self.table.read(_parts_written_on(rollback_days)), rollback_days
            )
            self._apply(
                snapshots, days[:RUNS_PER_PASS], reopened_versions, rollback_days
            )
        self.merge(snapshots, days)

    def _apply(
        self,
        snapshots: DataFrame,
        days: Sequence[date],
        open_versions: DataFrame | None,
        rollback_days: Sequence[date] = (),
    ) -> None:
        merged_days = sorted(
            set(self.merged_days).difference(rollback_days).union(days)
        )
        closed_partition = F.concat(
            F.lit(f"{_CLOSED_PART_PREFIX}-"), utc_date("effective_to").cast("string")
        )
        apply_fn = (
            apply_runs_despite_damage if self.table.notes.get("adopted") else apply_runs
        )
        versions = self._annotate(
            apply_fn(snapshots, days, self.spec, open_versions)
        ).withColumn(
            "part", F.when(F.col("is_current"), _OPEN_PART).otherwise(closed_partition)
        )
        self.table.replace_parts(
            # Rebalance backfills to avoid small files: every task would otherwise write one per day.
            versions.hint("rebalance", "part") if len(days) > 1 else versions,
            part=F.col("part"),
            outdated=_parts_written_on(rollback_days),
            notes={"merged_days": [day.isoformat() for day in merged_days]},
        )


def _parts_written_on(days: Sequence[date]) -> list[str]:
    return [_OPEN_PART, *(f"{_CLOSED_PART_PREFIX}-{day}" for day in days)]
