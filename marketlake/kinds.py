"""The two listing kinds, with the names and thresholds that differ between their jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.anomalies import DEFAULT_RULE, MedianRule
from marketlake.session import run_concurrently


@dataclass(frozen=True)
class ListingKind:
    """Column names, price bounds and table names of one kind of listing.

    Attributes:
        area: The column with the listing's area, in units of `unit_label`.
        unit_price: The column with USD per unit of area.
        quoted_unit_price: The source field for the unit price, inside `prices`.
        peer_group: Grouping columns that define comparable listings for anomaly detection.
        plausible_prices: A unit price outside these bounds is always an anomaly.
        credible_prices: Exclusive bounds that a corrected unit price must meet to be published.
        market_splits: Columns that define market segments, which are never aggregated together.
        anomaly_rule: The rule for how far a unit price may exceed those of its peer group.
    """

    name: str
    area: str
    unit_label: str
    unit_price: str
    quoted_unit_price: str
    peer_group: tuple[str, ...]
    plausible_prices: tuple[int, int]
    credible_prices: tuple[int, int]
    market_splits: tuple[str, ...]
    listings_table: str
    stored_prices_table: str
    dimension_table: str
    price_table: str
    summary_table: str
    anomaly_rule: MedianRule = DEFAULT_RULE


APARTMENTS = ListingKind(
    name="apartments",
    area="square",
    unit_label="m2",
    unit_price="sqm_price",
    quoted_unit_price="m2_price",
    peer_group=("district", "rooms"),
    plausible_prices=(100, 5_000),
    credible_prices=(300, 2_500),
    market_splits=(),
    listings_table="apartment_listings",
    stored_prices_table="stored_apartment_prices",
    dimension_table="realty_dim",
    price_table="realty_price_fact",
    summary_table="market_summary",
)

PLOTS = ListingKind(
    name="plots",
    area="land_square",
    unit_label="are",
    unit_price="are_price",
    quoted_unit_price="are_price",
    peer_group=("district", "purpose"),
    plausible_prices=(50, 80_000),
    credible_prices=(3_000, 100_000),
    market_splits=("purpose",),
    listings_table="plot_listings",
    stored_prices_table="stored_plot_prices",
    dimension_table="plots_dim",
    price_table="plots_price_fact",
    summary_table="plots_market_summary",
)

KINDS = (APARTMENTS, PLOTS)


def union_of_kinds(
    spark: SparkSession, build: Callable[[ListingKind], DataFrame]
) -> DataFrame:
    """Run `build` for all kinds concurrently and union the results with a leading `kind` column."""

    def build_with_kind(kind: ListingKind) -> DataFrame:
        return build(kind).select(F.lit(kind.name).alias("kind"), "*")

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, build_with_kind, KINDS)
    )
