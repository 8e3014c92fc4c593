"""Apartment unit price distributions: exact by group and grid cell, approximate by rolling week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.geo import (
    grid_cell,
    has_coordinates,
    explode_neighbour_offsets,
)
from marketlake.kinds import APARTMENTS
from marketlake.operators.groups import GroupProfile
from marketlake.operators.quantiles import (
    histogram,
    lower_quantile,
    lower_quantiles,
    with_cumulative_weights,
)
from marketlake.plans.cleaning.listings import (
    filter_plausible_quoted_prices,
    deduplicate_daily_listings,
    read_listings,
)
from marketlake.plans.market.trends import WEEK_DAYS
from marketlake.sources.scratch import materialize

MAP_CELL_MICRODEGREES = 10_000

# A KLL sketch of this size has a rank error of about 0.15%.
SKETCH_SIZE = 2_000
ROLLING_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Aggregation levels of the cube, ordered by grouping ID.
_CUBE_LEVELS = {
    "district_rooms": ["district", "rooms"],
    "district": ["district"],
    "rooms": ["rooms"],
    "all": [],
}


def quartile_cube(apartments: DataFrame) -> DataFrame:
    """Compute exact daily quartiles of `m2_price` by district and rooms, with all subtotals.

    Subtotals are rolled up from the finest-grained histogram rather than from individual listings.
    """
    group_keys = ["snapshot_date", "district", "rooms"]
    price_histogram = histogram(
        deduplicate_daily_listings(apartments).filter("m2_price > 0"),
        group_keys,
        "m2_price",
    )
    grouping_sets = [
        ["m2_price", "snapshot_date", *columns] for columns in _CUBE_LEVELS.values()
    ]
    level = F.get(F.lit(list(_CUBE_LEVELS)), F.grouping_id().cast("int"))
    cube = materialize(
        price_histogram.groupingSets(grouping_sets, "m2_price", *group_keys).agg(
            level.alias("level"), F.sum("weight").alias("weight")
        )
    )
    groups = GroupProfile.measure(cube, ["snapshot_date", "level", "district", "rooms"])
    quartiles = lower_quantiles(cube, groups, "m2_price", q1=0.25, median=0.5, q3=0.75)
    return quartiles.withColumnRenamed("weight", "listings")


def price_map(apartments: DataFrame) -> DataFrame:
    """Compute each grid cell's daily median `m2_price` and the mean over its 3x3 neighbourhood."""
    geolocated = filter_plausible_quoted_prices(
        deduplicate_daily_listings(apartments)
    ).filter(has_coordinates())
    with_cells = geolocated.withColumns(
        {
            "cell_x": grid_cell(F.col("longitude"), MAP_CELL_MICRODEGREES),
            "cell_y": grid_cell(F.col("latitude"), MAP_CELL_MICRODEGREES),
        }
    )
    # Plausible prices are integers in a narrow range, which bounds each cell's histogram size.
    cell_groups = GroupProfile(("snapshot_date", "cell_x", "cell_y"))
    return (
        with_cumulative_weights(
            histogram(with_cells, cell_groups.keys, "m2_price"), cell_groups, "m2_price"
        )
        .groupBy(*cell_groups.keys)
        .agg(
            F.sum("weight").alias("listings"),
            lower_quantile("m2_price", 0.5).alias("median"),
            F.expr("sum(weight * m2_price) AS total"),
        )
        .select("*", explode_neighbour_offsets())
        .groupBy(
            "snapshot_date",
            F.expr("cell_x + dx AS cell_x"),
            F.expr("cell_y + dy AS cell_y"),
        )
        .agg(
            F.expr("max(listings) FILTER (WHERE dx = 0 AND dy = 0) AS listings"),
            F.expr("max(median) FILTER (WHERE dx = 0 AND dy = 0) AS median_price"),
            F.sum("listings").alias("nearby_listings"),
            F.expr("sum(total) / sum(listings) AS smoothed_price"),
        )
        .filter("listings IS NOT NULL")
    )


def rolling_quantiles(apartments: DataFrame) -> DataFrame:
    """Estimate trailing-week percentiles of `m2_price` per district by merging daily sketches."""
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(probability)).alias(name)
        for name, probability in ROLLING_QUANTILES.items()
    ]
    return (
        deduplicate_daily_listings(apartments)
        .filter("m2_price > 0 AND district IS NOT NULL")
        .groupBy("district", "snapshot_date")
        .agg(
            F.count("*").alias("observations"),
            F.kll_sketch_agg_bigint("m2_price", SKETCH_SIZE).alias("sketch"),
        )
        .selectExpr("*", f"explode(sequence(0, {WEEK_DAYS - 1})) AS age")
        .groupBy("district", F.date_add("snapshot_date", "age").alias("snapshot_date"))
        .agg(
            F.sum("observations").alias("observations"),
            F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"),
            F.min("age").alias("newest"),
        )
        .filter("newest = 0")
        .select("district", "snapshot_date", "observations", *quantiles)
    )


def price_quantile_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily quartiles of apartment unit prices over a cube of district and rooms."""
    return quartile_cube(read_listings(spark, data_dir, APARTMENTS))


def price_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily apartment prices on a 0.01-degree grid."""
    return price_map(read_listings(spark, data_dir, APARTMENTS))


def approx_rolling_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trailing-week apartment unit price percentiles to check the fixed price bounds."""
    return rolling_quantiles(read_listings(spark, data_dir, APARTMENTS))
