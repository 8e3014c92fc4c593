"""Flattened views of the raw listing tables, used as the input to every job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.choices import choice_value, usd_entry
from marketlake.functions.numbers import strictly_between
from marketlake.kinds import APARTMENTS, PLOTS, ListingKind
from marketlake.operators.groups import repartition_unless_skewed
from marketlake.operators.ranking import latest_per_key
from marketlake.sources.tables import read_table

# Title document codes that determine a plot's permitted land use.
BUILDING_LAND = 6
FARMLAND = 7


def flatten(raw: DataFrame, kind: ListingKind) -> DataFrame:
    """Flatten the nested numeric fields of raw listings without dropping any rows.

    `price_usd` and the area become doubles, and the source's quoted unit price (`m2_price` or
    `are_price`) becomes a top-level column unchanged. Adds `purpose` for plots. For apartments,
    adds `kitchen` and `ceiling` from the choice columns `kitchen_square` and `ceiling_height`.
    """
    column_types = {field.name: field.dataType for field in raw.schema}

    def resolve_choice(name: str) -> Column:
        return choice_value(F.col(name), column_types[name])

    usd = usd_entry()
    flat_columns = {
        "price_usd": choice_value(
            usd["price"], column_types["prices"].elementType["price"].dataType
        ),
        kind.quoted_unit_price: usd[kind.quoted_unit_price],
        kind.area: resolve_choice(kind.area),
    }
    if kind.name == PLOTS.name:
        flat_columns["purpose"] = plot_purpose(F.col("document"))
    else:
        flat_columns |= {
            "kitchen": resolve_choice("kitchen_square"),
            "ceiling": resolve_choice("ceiling_height"),
        }
    return raw.withColumns(flat_columns)


def plot_purpose(codes: Column) -> Column:
    """Classify a plot as `construction` or `sown` from its title document codes.

    The result is null if both or neither of the land use codes are present, or any code is null.
    """
    is_building_land = F.array_contains(codes, BUILDING_LAND)
    is_farmland = F.array_contains(codes, FARMLAND)
    return F.when(is_building_land & ~is_farmland, "construction").when(
        is_farmland & ~is_building_land, "sown"
    )


def read_listings(spark: SparkSession, data_dir: str, kind: ListingKind) -> DataFrame:
    """Read and flatten the listing table for the given kind."""
    return flatten(read_table(spark, data_dir, kind.listings_table), kind)


def deduplicate_daily_listings(listings: DataFrame) -> DataFrame:
    """Keep the last row per slug and snapshot date, whether or not it is valid."""
    return latest_per_key(
        listings.filter("slug IS NOT NULL"), ["slug", "snapshot_date"], ["row_id"]
    )


def deduplicate_for_timelines(listings: DataFrame) -> DataFrame:
    """Run `deduplicate_daily_listings` for jobs that then track each slug over time.

    Both steps share one shuffle and one sort, unless a skewed slug is too large for one task.
    """
    return deduplicate_daily_listings(
        repartition_unless_skewed(listings.filter("slug IS NOT NULL"), ["slug"])
    )


def latest_listing_per_slug(listings: DataFrame) -> DataFrame:
    """Return the latest row for each slug across all snapshots."""
    return latest_per_key(
        listings.filter("slug IS NOT NULL"), ["slug"], ["snapshot_date", "row_id"]
    )


def computed_unit_price(kind: ListingKind) -> Column:
    """Return the total price divided by the area, or null if the area is not positive."""
    return F.when(F.col(kind.area) > 0, F.try_divide("price_usd", kind.area))


def is_plausible_price(unit_price: Column, kind: ListingKind = APARTMENTS) -> Column:
    """Return a predicate for unit prices strictly within `kind.credible_prices`."""
    return strictly_between(unit_price, kind.credible_prices)


def filter_plausible_computed_prices(apartments: DataFrame) -> DataFrame:
    """Compute `sqm_price` and keep the apartments for which it is plausible."""
    with_unit_price = apartments.withColumn(
        "sqm_price", computed_unit_price(APARTMENTS)
    )
    return with_unit_price.filter(is_plausible_price(F.col("sqm_price")))


def filter_plausible_quoted_prices(apartments: DataFrame) -> DataFrame:
    """Keep the apartments whose `m2_price`, as quoted by the source, is plausible."""
    return apartments.filter(is_plausible_price(F.col("m2_price")))
