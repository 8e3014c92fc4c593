"""Pipeline that turns raw documents into packed training sequences.

Every stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input
tables. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import WORD_PATTERN, read_corpus
from marketlake.llm.jaccard import drop_near_duplicates
from marketlake.llm.mixing import apply_mixture, plan_mixture
from marketlake.llm.packing import pack, load_word_vocabulary
from marketlake.llm.quality import train_quality_model
from marketlake.llm.repeats import remove_repeats
from marketlake.llm.staging import materialize_result, working_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or that the co-trained model flags as junk or toxic."""
    return train_quality_model(docs, read_corpus(spark, sf_dir, "labels")).filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that repeat at least 100 earlier bytes, and drop documents left with no words.

    `n_chars` is recomputed from the new text. Documents without repeats are unchanged.
    """
    is_unchanged = F.size("spans") == 0
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    updated = F.col("row").withField("text", F.col("text")).withField("n_chars", length)
    rows = F.when(is_unchanged, F.array("row")).when(
        F.col("text").rlike(WORD_PATTERN), F.array(updated)
    )
    return remove_repeats(docs).select(F.inline(rows))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source has its target share of words. Copies keep their id."""
    return apply_mixture(docs, plan_mixture(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows and pack the chunks of token ids into sequences of 4,096 tokens."""
    return pack(docs, load_word_vocabulary()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with working_tables(spark) as write:
        for _, stage in upstream_stages:
            docs = write(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))
