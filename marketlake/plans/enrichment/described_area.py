"""Extract a plot's documented area from its description, as a rule-based correction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.text import extract_areas_in_ares
from marketlake.kinds import PLOTS
from marketlake.plans.cleaning.corrections import apply_corrections
from marketlake.plans.cleaning.listings import read_listings
from marketlake.plans.cleaning.publishing import is_publishable
from marketlake.sources.tables import repartition_if_small


def extract_text_areas(plots: DataFrame) -> DataFrame:
    """Return the mention count and smallest area, in ares, for each row that mentions an area.

    The smallest is used because sellers often add a larger area that is "in use" but not titled.
    """
    # The generator blocks predicate pushdown, so the regex is evaluated only once per row.
    mentioned_areas = F.explode(F.array(extract_areas_in_ares("description"))).alias(
        "ares"
    )
    return (
        plots.select("row_id", "slug", "land_square", mentioned_areas)
        .filter("size(ares) > 0")
        .select(
            "row_id",
            "slug",
            F.size("ares").alias("mentions"),
            F.array_min("ares").alias("described_ares"),
            F.col("land_square").alias("listed_ares"),
        )
        .distinct()
    )


def described_area_rule() -> Column:
    """Build a rule for `apply_corrections` that uses the smallest area in the full description.

    The rule does not correct prices.
    """
    min_area = F.nullifzero(F.array_min(extract_areas_in_ares("description")))

    def build_correction(area: Column) -> Column:
        null_price = F.lit(None).cast("double")
        source = F.lit("rule")
        fields = (
            area.alias("area"),
            null_price.alias("price_usd"),
            source.alias("confidence"),
        )
        return F.when(area.isNotNull(), F.struct(*fields))

    return F.get(F.transform(F.array(min_area), build_correction), 0)


def extract_described_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area in each plot row's description alongside its listed area."""
    return extract_text_areas(
        repartition_if_small(read_listings(spark, data_dir, PLOTS), "row_id")
    )


def plots_corrected_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged plots whose description changes their area, and whether each is published."""
    plots = read_listings(spark, data_dir, PLOTS)
    return (
        apply_corrections(plots, described_area_rule(), PLOTS)
        .filter("abs(land_square - square_original) > 1e-9 * square_original")
        .select(
            "snapshot_date",
            "slug",
            "purpose",
            "square_original",
            "land_square",
            "are_price",
            is_publishable(PLOTS).eqNullSafe(True).alias("is_published"),
        )
    )
