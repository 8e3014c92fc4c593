"""Update the daily tables with late-arriving rows or replies for days already processed."""

from __future__ import annotations

from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import APARTMENTS, ListingKind
from marketlake.operators.snapshots import snapshot_days
from marketlake.plans.cleaning.listings import read_listings
from marketlake.plans.daily.job import DailyTables, update_tables
from marketlake.sources.scratch import new_scratch_path
from marketlake.sources.tables import read_table

# Time on the snapshot date by which the nightly run has read its input.
CUT_OFF = time(2, tzinfo=UTC)

_VERSION_COLUMNS = ("slug", "effective_from", "effective_to", "is_current")
_METRIC_COLUMNS = ("price", "price_change", "square", "object_count")


def find_late_days(
    listings: DataFrame, replies: DataFrame, kind: ListingKind, since: datetime
) -> list[date]:
    """Return the snapshot dates with listings or replies that arrived at or after `since`."""
    late_listings = listings.filter(F.col("landed_at") >= since)
    late_replies = replies.filter(
        (F.col("kind") == kind.name) & (F.col("replied_at") >= since)
    )
    return snapshot_days(
        late_listings.select("snapshot_date").union(
            late_replies.select("snapshot_date")
        )
    )


def reprocess_late_data(
    spark: SparkSession,
    kind: ListingKind,
    data_dir: str,
    output_dir: str,
    since: datetime,
) -> DailyTables:
    """Reprocess days with late data and all subsequent days, so the tables match a full rebuild."""
    listings = read_listings(spark, data_dir, kind)
    replies = read_table(spark, data_dir, "model_replies")
    days = find_late_days(listings, replies, kind, since)
    return update_tables(listings, replies, kind, output_dir, days, redo=True)


def redo_late_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three apartment tables as of the last cutoff and after reprocessing late data."""
    listings = read_listings(spark, data_dir, APARTMENTS)
    replies = read_table(spark, data_dir, "model_replies")
    cut_off = datetime.combine(
        max(snapshot_days(listings), default=date.today()), CUT_OFF
    )
    output_dir = new_scratch_path(spark, "redo")
    before = update_tables(
        listings.filter(F.col("landed_at") < cut_off),
        replies.filter(F.col("replied_at") < cut_off),
        APARTMENTS,
        output_dir,
    )
    after = reprocess_late_data(spark, APARTMENTS, data_dir, output_dir, cut_off)
    return _union_daily_tables(before, "before").union(
        _union_daily_tables(after, "after")
    )


def _union_daily_tables(tables: DailyTables, stage: str) -> DataFrame:
    """Union the three apartment tables, mapping their main metrics to a common schema."""
    dfs_by_table = {
        tables.kind.price_table: tables.prices.read().selectExpr(
            *_VERSION_COLUMNS, "sqm_price AS price", "sqm_price_change AS price_change"
        ),
        tables.kind.summary_table: tables.summary.read().selectExpr(
            *_VERSION_COLUMNS,
            "total_price AS price",
            "total_price_change AS price_change",
            "total_square AS square",
            "object_count",
        ),
        tables.kind.dimension_table: tables.dimension.read().selectExpr(
            "slug", "updated_at AS effective_from", "price_original AS price", "square"
        ),
    }
    labeled_dfs = (
        df.withColumn("table_name", F.lit(name)) for name, df in dfs_by_table.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
    return combined.select(
        F.lit(stage).alias("stage"), "table_name", *_VERSION_COLUMNS, *_METRIC_COLUMNS
    )
