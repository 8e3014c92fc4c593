"""Measure the impact of the text model's corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import null_as_false
from marketlake.kinds import APARTMENTS, ListingKind
from marketlake.plans.cleaning.corrections import read_corrected, was_corrected
from marketlake.plans.cleaning.listings import is_plausible_price


def impact_by_confidence(corrected: DataFrame, kind: ListingKind) -> DataFrame:
    """Count corrected rows by confidence, and by price plausibility before and after correction."""
    was_plausible = null_as_false(
        is_plausible_price(F.try_divide("price_original", "square_original"), kind)
    )
    is_plausible = null_as_false(is_plausible_price(F.col(kind.unit_price), kind))
    return (
        corrected.filter(was_corrected())
        .groupBy("llm_confidence")
        .agg(
            F.count("*").alias("corrected"),
            F.count_if("square_corrected_by_llm").alias("area_corrected"),
            F.count_if("price_corrected_by_llm").alias("price_corrected"),
            F.count_if(is_plausible & ~was_plausible).alias("rescued"),
            F.count_if(was_plausible & ~is_plausible).alias("lost"),
            F.count_if(~was_plausible & ~is_plausible).alias("still_out"),
        )
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count apartments corrected into or out of the plausible price range, by confidence."""
    return impact_by_confidence(read_corrected(spark, data_dir, APARTMENTS), APARTMENTS)
