"""SCD Type 2 history: build versions with validity periods and percent changes from snapshots.

In each daily run, for each key:

* A key that is present with unchanged fields keeps its open version.
* Any other present key opens a new version, which closes the previous one.
* An absent key closes its version. If that had any non-null field, a *tombstone* with null fields
  replaces it, so that the deletion is visible in the current rows until the next run.

Any number of runs is applied in one shuffle and without a join. A key has at most one row per run,
and its stored version is treated as run -1. The first window compares each row with the adjacent
ones to find *change events*, the runs in which the key's version changes. The second window
closes each version at the next change event.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marketlake.functions.numbers import (
    all_of,
    any_of,
    nearly_equal,
    percent_change_or_zero,
)
from marketlake.functions.times import day_array, run_number, run_time
from marketlake.operators.groups import split_by_group_size
from marketlake.operators.snapshots import filter_by_days
from marketlake.sources.scratch import broadcast_if_small, materialize


@dataclass(frozen=True)
class HistorySpec:
    """Configuration of an SCD Type 2 history table.

    Attributes:
        keys: The business key columns. They are never null.
        fields: The tracked columns. Each double column gets a `<field>_change` in percent.
        tombstones: Whether a deleted key opens a version with null fields.
        tolerance: Doubles within this relative tolerance of the open version count as unchanged.
    """

    keys: tuple[str, ...]
    fields: tuple[str, ...]
    tombstones: bool = True
    tolerance: float = 0.0


def apply_runs(
    snapshots: DataFrame,
    days: Sequence[date],
    spec: HistorySpec,
    current: DataFrame | None = None,
) -> DataFrame:
    """Apply the runs for `days` and return the versions that they open, close or leave open.

    Args:
        snapshots: `snapshot_date`, the keys and the fields; at most one row per key and day.
        days: The run dates, in order. A day without rows is a run in which every key is absent.
        spec: The keys, tracked columns and versioning options.
        current: The versions that are open before the first run, at most one per key.
    """
    timelines = _build_timelines(snapshots, days, spec, current)
    return _versions(_detect_changes(timelines, days, spec), days, spec)


def apply_runs_despite_damage(
    snapshots: DataFrame, days: Sequence[date], spec: HistorySpec, current: DataFrame
) -> DataFrame:
    """Apply runs like `apply_runs`, but tolerate keys with duplicate open versions.

    Each duplicate is tracked as a separate *lineage* until it ends. A key that reappears after all
    its lineages have ended restarts only once. Lineages are partitioned like separate keys.
    """
    valid, duplicates = split_by_group_size(current, spec.keys, max_rows=1)
    if duplicates is None:
        return apply_runs(snapshots, days, spec, current)

    lineages = _with_lineage_ids(duplicates, spec)
    lineage_spec = replace(spec, keys=(*spec.keys, "_line"))
    lineage_keys = broadcast_if_small(lineages.select(*lineage_spec.keys))
    valid_snapshots = snapshots.join(
        lineage_keys.filter("_line IS NULL"), list(spec.keys), "left_anti"
    )
    lineage_snapshots = snapshots.join(lineage_keys, list(spec.keys))
    all_snapshots = valid_snapshots.unionByName(
        lineage_snapshots, allowMissingColumns=True
    )
    open_versions = valid.unionByName(lineages, allowMissingColumns=True)
    # Repartition, or Spark would reuse the join partitioning and put a key's lineages in one task.
    timelines = _build_timelines(
        all_snapshots, days, lineage_spec, open_versions
    ).repartition(*lineage_spec.keys)
    end_run = F.min(F.when(F.isnull("_values"), F.col("_run"))).over(
        _run_window(lineage_spec)
    )
    changes = (
        _detect_changes(timelines, days, lineage_spec)
        .withColumn("_end", end_run)
        .filter("_line IS NULL OR _end IS NULL OR _end = _run")
    )
    return _versions(changes, days, lineage_spec).drop("_line")


def open_versions_before_runs(
    versions: DataFrame, rollback_days: Sequence[date]
) -> DataFrame:
    """Roll back the latest runs, given the versions that they closed or left open.

    Versions created by those runs are dropped, and the rest are reopened.
    """
    run_times = F.transform(day_array(rollback_days), lambda day: run_time(day))
    return versions.filter(
        ~F.array_contains(run_times, F.col("effective_from"))
    ).withColumns(
        {"effective_to": F.lit(None).cast("timestamp"), "is_current": F.lit(True)}
    )


def _with_lineage_ids(duplicates: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add a lineage ID, `_line`. It is null for the one lineage per key that may restart."""
    with_ids = materialize(
        duplicates.withColumn("_line", F.monotonically_increasing_id())
    )
    # A lineage that starts with non-null values lasts at least as long as any other.
    priority = F.struct(_has_values(F.struct(*spec.fields), spec), "_line")
    longest_lineages = with_ids.groupBy(*spec.keys).agg(
        F.max(priority)["_line"].alias("_last_line")
    )
    return with_ids.join(materialize(longest_lineages), list(spec.keys)).select(
        *duplicates.columns, F.nullif("_line", "_last_line").alias("_line")
    )


def _build_timelines(
    snapshots: DataFrame,
    days: Sequence[date],
    spec: HistorySpec,
    current: DataFrame | None,
) -> DataFrame:
    """Return each key's `_values` for every `_run` in which it is present.

    Current versions become run -1, with their remaining columns in `_stored`.
    """
    values = F.struct(*spec.fields).alias("_values")
    run = run_number(F.col("snapshot_date"), days).alias("_run")
    timelines = filter_by_days(snapshots, days).select(*spec.keys, run, values)
    if current is not None:
        stored = F.struct(*current.drop(*spec.keys, *spec.fields).columns).alias(
            "_stored"
        )
        initial_state = current.select(
            *spec.keys, F.lit(-1).alias("_run"), values, stored
        )
        timelines = timelines.unionByName(initial_state, allowMissingColumns=True)
    return _apply_tolerance(timelines, spec) if spec.tolerance else timelines


def _detect_changes(
    timelines: DataFrame, days: Sequence[date], spec: HistorySpec
) -> DataFrame:
    """Return each `_run` where a key changes from `_before` to `_values`; null means no version."""
    tombstone = F.struct(*[F.lit(None).alias(name) for name in spec.fields])

    def tombstone_after(version: Column) -> Column:
        return F.when(_has_values(version, spec) & spec.tombstones, tombstone)

    def build_event(condition: Column, run_offset: int, new_values: Column) -> Column:
        return F.struct(
            F.when(condition, run + run_offset).alias("run"), new_values.alias("values")
        )

    run = F.col("_run")
    values = F.col("_values")
    missed_runs = F.col("_absences")
    run_gap = F.col("_since")
    prev_values = F.col("_last")
    window = _run_window(spec)
    before = F.when(run_gap == 1, prev_values).when(
        run_gap == 2, tombstone_after(prev_values)
    )
    is_changed = ~F.col("_before").eqNullSafe(values)
    events = F.array(
        build_event(is_changed, 0, values),
        build_event(missed_runs > 0, 1, tombstone_after(values)),
        build_event(
            (missed_runs > 1) & tombstone_after(values).isNotNull(), 2, F.lit(None)
        ),
    )
    return (
        timelines.withColumns(
            {
                "_last": F.lag(values).over(window),
                "_since": run - F.lag(run).over(window),
                "_absences": F.lead(run, default=len(days)).over(window) - run - 1,
            }
        )
        .withColumn("_before", before)
        .filter(is_changed | (missed_runs > 0))
        .withColumn("_turn", F.explode(events))
        .withColumns({"_run": F.col("_turn.run"), "_values": F.col("_turn.values")})
        .filter(run.isNotNull())
    )


def _versions(changes: DataFrame, days: Sequence[date], spec: HistorySpec) -> DataFrame:
    def get_run_time(run_col: str) -> Column:
        return run_time(F.get(day_array(days), run_col))

    def stored_or_default(name: str, default: Column) -> Column:
        if "_stored" not in changes.columns:
            return default
        return F.when(F.col("_run") < 0, F.col("_stored")[name]).otherwise(default)

    columns = {}
    for name in spec.fields:
        old = F.col("_before")[name]
        new = F.col("_values")[name]
        columns[name] = new
        if name in _double_columns(changes):
            is_unchanged = nearly_equal(old, new, spec.tolerance)
            pct_change = F.when(is_unchanged, 0.0).otherwise(
                percent_change_or_zero(old, new)
            )
            columns[f"{name}_change"] = stored_or_default(f"{name}_change", pct_change)
    columns["effective_from"] = stored_or_default(
        "effective_from", get_run_time("_run")
    )
    columns["effective_to"] = F.coalesce(
        get_run_time("_until"), stored_or_default("effective_to", F.lit(None))
    )
    columns["is_current"] = F.isnull("_until")
    return (
        changes.withColumn("_until", F.lead("_run").over(_run_window(spec)))
        .filter("_values IS NOT NULL")
        .select(*spec.keys, *[column.alias(name) for name, column in columns.items()])
    )


def _apply_tolerance(timelines: DataFrame, spec: HistorySpec) -> DataFrame:
    """Replace a row's values with the open version's when they are all within the tolerance.

    Comparing only with the previous run would miss small changes that accumulate over time.
    """
    tolerances = dict.fromkeys(spec.fields, 0.0) | dict.fromkeys(
        _double_columns(timelines), spec.tolerance
    )

    def carry_forward(acc: Column, row: Column) -> Column:
        old, new = acc["_values"], row["_values"]
        matches = [
            nearly_equal(old[name], new[name], tol) for name, tol in tolerances.items()
        ]
        is_unchanged = all_of([row["_run"] == acc["_run"] + 1, *matches])
        return F.when(is_unchanged, row.withField("_values", old)).otherwise(row)

    run_history = F.collect_list(F.struct("_run", "_values")).over(_run_window(spec))
    effective_values = F.aggregate("_so_far", F.get("_so_far", 0), carry_forward)[
        "_values"
    ]
    return timelines.withColumn("_so_far", run_history).withColumn(
        "_values", effective_values
    )


def _run_window(spec: HistorySpec) -> WindowSpec:
    return Window.partitionBy(*spec.keys).orderBy("_run")


def _has_values(version: Column, spec: HistorySpec) -> Column:
    return any_of(version[name].isNotNull() for name in spec.fields)


def _double_columns(df: DataFrame) -> list[str]:
    fields = df.schema["_values"].dataType
    return [field.name for field in fields if field.dataType == DoubleType()]
