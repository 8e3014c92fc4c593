"""Test that jobs with a plain SQL equivalent return the same rows as that query."""

import pytest

from marketlake.plain_sql import has_plain_sql
from marketlake.registry import all_jobs
from tests.compare import assert_matches_sql

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_plain_sql(name)]

# Jobs that switch strategy when a group or one side of a join exceeds a size threshold.
SIZE_AWARE_JOBS = (
    "apartments_flag_anomalies",
    "audit_price_history",
    "bargain_backtest",
    "compact_price_history",
    "daily_inventory",
    "duplicate_conflicts",
    "iterative_outlier_trimming",
    "merge_price_snapshot",
    "prediction_error_by_month",
    "price_quantile_cube",
    "quarantine_listings",
    "repair_late_rows",
    "snapshot_change_feed",
    "stream_bargain_alerts",
)


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", SIZE_AWARE_JOBS)
def test_matches_sql_when_every_group_is_oversized(spark, odd_dir, tight_limits, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_jobs_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).isEmpty()
