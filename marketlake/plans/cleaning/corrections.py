"""Apply corrections to flagged listings and record the original values in audit columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.kinds import APARTMENTS, ListingKind
from marketlake.plans.cleaning.listings import computed_unit_price, read_listings
from marketlake.plans.cleaning.normalize import flag, normalize
from marketlake.plans.cleaning.replies import parse_replies
from marketlake.sources.scratch import broadcast_if_small
from marketlake.sources.tables import read_table

AUDIT_COLUMNS = (
    "llm_confidence",
    "square_original",
    "price_original",
    "square_corrected_by_llm",
    "price_corrected_by_llm",
)


def is_eligible_for_correction() -> Column:
    """Return a predicate for rows that are flagged as anomalies and have a description."""
    return F.expr("is_anomaly AND has_description")


def was_corrected() -> Column:
    """Return a predicate for rows whose area or price came from a correction."""
    return F.expr("square_corrected_by_llm OR price_corrected_by_llm")


def apply_corrections(
    listings: DataFrame,
    corrections: DataFrame | Column,
    kind: ListingKind,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Normalize and flag listings, correct the eligible ones, and recompute every unit price.

    Args:
        listings: Flattened listing rows.
        corrections: Either a DataFrame with `area`, `price_usd` and `confidence`, unique on `slug`
            and `snapshot_date`, or a struct expression that extracts those fields from
            `description` and is evaluated only for eligible rows. The confidence is recorded but
            does not affect whether a correction is applied.
        kind: The listing kind.
        carry: Columns to pass through in addition to the price, area, flag and audit columns.
    """
    attach_corrections = (
        _flag_and_extract if isinstance(corrections, Column) else _join_and_flag
    )
    correction = F.when(is_eligible_for_correction(), F.col("correction"))
    return (
        attach_corrections(
            listings,
            corrections,
            kind,
            [kind.area, "price_usd", "has_description", *carry],
        )
        .withColumns(
            {
                "llm_confidence": correction["confidence"],
                "square_original": F.col(kind.area),
                "price_original": F.col("price_usd"),
                "square_corrected_by_llm": correction["area"].isNotNull(),
                "price_corrected_by_llm": correction["price_usd"].isNotNull(),
                kind.area: F.coalesce(correction["area"], kind.area),
                "price_usd": F.coalesce(correction["price_usd"], "price_usd"),
            }
        )
        .withColumn(kind.unit_price, computed_unit_price(kind))
        .drop("correction")
    )


def read_corrections(
    spark: SparkSession, data_dir: str, kind: ListingKind
) -> DataFrame:
    """Read the stored model replies for a listing kind and parse them into corrections."""
    return parse_replies(read_table(spark, data_dir, "model_replies"), kind)


def read_corrected(
    spark: SparkSession, data_dir: str, kind: ListingKind, carry: Sequence[str] = ()
) -> DataFrame:
    """Read listings and corrections from the input tables and run `apply_corrections`."""
    listings = read_listings(spark, data_dir, kind)
    return apply_corrections(
        listings, read_corrections(spark, data_dir, kind), kind, carry
    )


def apartments_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily apartment listings with LLM corrections applied, including audit columns."""
    return read_corrected(spark, data_dir, APARTMENTS).select(
        "snapshot_date", "slug", "square", "price_usd", "sqm_price", *AUDIT_COLUMNS
    )


def _join_and_flag(
    listings: DataFrame, corrections: DataFrame, kind: ListingKind, carry: Sequence[str]
) -> DataFrame:
    """Join corrections before flagging, while listings are still partitioned by slug and day."""
    correction_structs = corrections.selectExpr(
        "slug", "snapshot_date", "struct(area, price_usd, confidence) AS correction"
    )
    normalized = normalize(listings, kind).join(
        correction_structs, ["slug", "snapshot_date"], "left"
    )
    return flag(normalized, kind, ["correction", *carry])


def _flag_and_extract(
    listings: DataFrame, rule: Column, kind: ListingKind, carry: Sequence[str]
) -> DataFrame:
    """Flag anomalies before extracting corrections, so only eligible descriptions are parsed."""
    flagged = flag(normalize(listings, kind), kind, ["row_id", *carry])
    eligible_ids = broadcast_if_small(
        flagged.filter(is_eligible_for_correction()).select("row_id")
    )
    extracted = listings.join(eligible_ids, "row_id", "left_semi").select(
        "row_id", rule.alias("correction")
    )
    return flagged.join(broadcast_if_small(extracted.distinct()), "row_id", "left")
