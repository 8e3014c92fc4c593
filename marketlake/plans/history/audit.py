"""Audit price histories for integrity violations caused by interrupted runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import sum_where
from marketlake.functions.times import end_micros, start_micros
from marketlake.operators.groups import GroupProfile
from marketlake.plans.history.stored import read_stored_prices

# Row-level checks, each mapped to the aggregate that counts its violations over distinct rows.
_ROW_CHECKS = {
    "repeated": "sum(copies - 1)",
    "flag_mismatch": "count_if(is_current = (effective_to IS NOT NULL))",
    "inverted": "count_if(effective_to <= effective_from)",
    "bad_price": "count_if(unit_price <= 0)",
}


def find_integrity_violations(versions: DataFrame) -> DataFrame:
    """Count violating rows by kind, slug and `problem`, omitting zero counts.

    Runs the row-level checks plus `several_current` and `overlap`. A row overlaps if it starts
    before the maximum end time of the earlier rows, which avoids a self-join.
    """
    profile = GroupProfile.probe(versions, ["slug", "kind"])
    stats_by_start = (
        profile.gather(versions)
        .groupBy(*versions.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*profile.keys, start_micros().alias("start"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if("is_current").alias("current"),
            F.max(end_micros()).alias("end"),
            *[
                F.expr(count_sql).alias(problem)
                for problem, count_sql in _ROW_CHECKS.items()
            ],
        )
    )
    return (
        profile.max_before(stats_by_start, "start", reach=F.col("end"))
        .groupBy(*profile.keys)
        .agg(
            F.expr("if(sum(current) > 1, sum(current), 0) AS several_current"),
            sum_where(F.col("start") < F.col("reach"), F.col("rows")).alias("overlap"),
            *[F.sum(problem).alias(problem) for problem in _ROW_CHECKS],
        )
        .unpivot(["kind", "slug"], None, "problem", "row_count")
        .filter("row_count > 0")
    )


def audit_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the integrity violations in both stored price histories, per listing and problem."""
    return find_integrity_violations(read_stored_prices(spark, data_dir))
