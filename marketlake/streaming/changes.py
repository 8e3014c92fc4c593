"""Changelog tables for row-level updates, and scope filters that limit work to a batch's listings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.sources.scratch import broadcast_if_small, materialize
from marketlake.sources.versioned import VersionedTable

Scope = Callable[[DataFrame], DataFrame]

# Up to this many slugs are filtered with an IN list, which can be pushed down to the scan.
_MAX_IN_LIST_SLUGS = 100


def everything(rows: DataFrame) -> DataFrame:
    """Return all rows unfiltered (the identity scope)."""
    return rows


def batch_slug_scope(batch: DataFrame) -> Scope:
    """Return a scope that filters rows to the slugs in the batch."""
    slugs = materialize(batch.select("slug").dropna().distinct())
    slug_values = [slug for (slug,) in slugs.take(_MAX_IN_LIST_SLUGS + 1)]
    if len(slug_values) <= _MAX_IN_LIST_SLUGS:
        return lambda rows: rows.filter(F.col("slug").isin(slug_values))
    slugs = broadcast_if_small(slugs)
    return lambda rows: rows.join(slugs, "slug", "left_semi").select(*rows.columns)


class ChangeTable:
    """A table stored as a changelog, where `sign` is 1 for an insert and -1 for a retraction.

    `part` is the partition expression, usually a date. Partitions with many writes are compacted.
    """

    def __init__(self, table: VersionedTable, part: Column):
        self.table = table
        self._part = part

    def parts_from(self, start_part: str) -> list[str]:
        """Return the partition names that sort at or after `start_part`."""
        return [part for part in self.table.parts if part >= start_part]

    def read(
        self, parts: Iterable[str] | None = None, scope: Scope = everything
    ) -> DataFrame:
        """Return the current rows in the given partitions and scope."""
        return _net_changes(scope(self.table.read(parts))).drop("sign")

    def revise(
        self,
        rows: DataFrame,
        parts: Iterable[str],
        scope: Scope,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace the current rows in `parts` and `scope` with `rows`, writing only the diff."""
        if parts_to_compact := self.table.scattered_parts:
            self.table.replace_parts(
                self._filed(_net_changes(self.table.read(parts_to_compact))),
                F.col("part"),
                parts_to_compact,
            )
        changes = rows.withColumn("sign", F.lit(1))
        if self.table.exists:
            retractions = scope(self.table.read(parts)).withColumn(
                "sign", -F.col("sign")
            )
            changes = _net_changes(changes.unionByName(retractions))
        self.table.append(self._filed(changes), F.col("part"), notes)

    def _filed(self, changes: DataFrame) -> DataFrame:
        return changes.withColumn("part", self._part).hint("rebalance", "part")


def _net_changes(changes: DataFrame) -> DataFrame:
    grouped = changes.groupBy(*changes.drop("sign").columns)
    return grouped.agg(F.sum("sign").cast("int").alias("sign")).filter("sign != 0")
