"""Saved SQL queries for previewing tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.kinds import KINDS
from marketlake.sources.catalog import qualified_name
from marketlake.sources.tables import read_table

PREVIEW_ROWS = 100

# Maps each stored price table to its price column.
PRICE_TABLES = {
    **{kind.stored_prices_table: kind.unit_price for kind in KINDS},
    "predicted_prices": "sqm_price",
}

_TIE_BREAKERS = ("slug", "unit_price", "effective_to", "is_current")

LATEST_VERSIONS_SQL = f"""
    SELECT :table AS table_name, slug, IDENTIFIER(:price) AS unit_price,
        effective_from, effective_to, is_current
    FROM IDENTIFIER(:table)
    ORDER BY effective_from DESC, {", ".join(f"{name} NULLS LAST" for name in _TIE_BREAKERS)}
    LIMIT {PREVIEW_ROWS}
"""


def preview(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Return the first rows of a catalog table, ordered by all columns."""
    table = qualified_name(database, name)
    return spark.sql(f"SELECT * FROM {table} ORDER BY ALL LIMIT {PREVIEW_ROWS}")


def saved_table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each stored price table as a temp view and return its 100 latest versions."""
    previews = []
    for table, price_col in PRICE_TABLES.items():
        read_table(spark, data_dir, table).createOrReplaceTempView(table)
        previews.append(
            spark.sql(LATEST_VERSIONS_SQL, {"table": table, "price": price_col})
        )
    window = Window.partitionBy("table_name").orderBy(
        F.desc("effective_from"), *map(F.asc_nulls_last, _TIE_BREAKERS)
    )
    combined = reduce(DataFrame.union, previews)
    position = F.row_number().over(window).alias("position")
    return combined.select("table_name", position, *combined.columns[1:])
