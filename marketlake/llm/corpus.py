"""Readers for the corpus input tables, and the key columns that identify a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Document key in the `select_texts` output. `variant` distinguishes texts that share an id.
DOCUMENT_KEYS = ["doc_id", "variant"]


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `pages` or `embeddings` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, `variant` and `text`, and pack the input columns into the `row` struct.

    Nesting the input columns avoids name collisions with an operator's intermediate columns.
    """
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("variant"),
        text_or_empty(),
        F.struct("*").alias("row"),
    )
