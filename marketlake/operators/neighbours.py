"""Exact k-nearest neighbours on the sphere, at a cost that does not grow with point density.

A fixed grid yields more candidate pairs as density rises, so each point gets its own radius:

1. Rows with the same coordinates form a *site*, which keeps only the first k + 1 as candidates.
2. Sites are sorted along a Z-order curve. Adjacent sites on the curve give an upper bound on the
   distance to a site's true neighbours: its search radius, stored as `reach`.
3. Each site probes the grid whose cell size fits its radius, so it is compared with few sites.
4. Each row takes its site's result, excluding itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.geo import cartesian_m, haversine_distance_m, z_order
from marketlake.operators.ranking import top_n_per_key
from marketlake.session import (
    MAX_BROADCAST_BYTES,
    pickle_module_by_value,
    get_size_limit,
)
from marketlake.sources.scratch import materialize

pickle_module_by_value(__name__)

# Distances are ranked in whole millimetres, so a slightly more distant point may still win a tie.
_TIE_TOLERANCE_M = 0.002

_AXES = ("x", "y", "z")
_CELL_COLUMNS = ("cell_size", "cell_x", "cell_y", "cell_z")

# A site probes at most eight cells, and each probe row is about a hundred bytes.
_PROBE_BYTES_PER_SITE = 8 * 100


def nearest_neighbours(
    df: DataFrame, keys: Sequence[str], id_col: str, k: int, max_distance_m: float
) -> DataFrame:
    """Find each row's `k` nearest neighbours with the same keys within `max_distance_m`.

    Rows must have a valid `longitude` and `latitude`, non-null numeric keys, and a unique
    `id_col`, which breaks ties between distances rounded to millimetres.

    Returns:
        `id_col`, a 1-based `rank`, `distance_m`, and `neighbour`: a struct of the neighbour's
        ID and any additional columns.
    """
    df = materialize(df)
    site_keys = [*keys, "longitude", "latitude"]
    member = F.struct(
        id_col, *[name for name in df.columns if name not in (*site_keys, id_col)]
    )
    k_with_self = k + 1
    sites = top_n_per_key(df, site_keys, [id_col], k_with_self).groupBy(*site_keys)
    sites = sites.agg(F.collect_list(member).alias("members"))
    sites = materialize(_with_search_radius(sites, keys, k_with_self, max_distance_m))

    coord_cols = ("longitude", "latitude", "other.longitude", "other.latitude")
    candidates = (
        _join_sites_within_radius(sites, keys)
        .withColumn("distance_m", haversine_distance_m(*map(F.col, coord_cols)))
        .filter(F.col("distance_m") <= max_distance_m)
        .select(
            *site_keys,
            F.floor(F.col("distance_m") * 1_000 + 0.5).alias("millimetres"),
            F.explode("other.members").alias("neighbour"),
            "distance_m",
        )
    )
    ranked = F.sort_array(
        F.collect_list(F.struct("millimetres", "neighbour", "distance_m"))
    )
    nearest = (
        top_n_per_key(
            candidates, site_keys, ["millimetres", f"neighbour.{id_col}"], k_with_self
        )
        .groupBy(*site_keys)
        .agg(ranked.alias("nearest"))
    )
    neighbours = F.filter("nearest", lambda x: x["neighbour"][id_col] != F.col(id_col))
    return (
        df.join(nearest, site_keys)
        .select(id_col, F.posexplode(F.slice(neighbours, 1, k)).alias("place", "found"))
        .select(
            id_col, F.expr("place + 1 AS rank"), "found.distance_m", "found.neighbour"
        )
    )


def _with_search_radius(
    sites: DataFrame, keys: Sequence[str], min_rows: int, max_distance_m: float
) -> DataFrame:
    """Add Cartesian coordinates, the search radius (`reach`) and a matching grid `cell_size`."""

    def add_radius(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            radius = (
                np.minimum(_search_radius_bounds(batch, keys, min_rows), max_distance_m)
                + _TIE_TOLERANCE_M
            )
            yield batch.append_column("reach", pa.array(radius))

    coords = F.col("longitude"), F.col("latitude")
    z_ordered = (
        sites.withColumn("curve", z_order(*coords))
        .orderBy(*keys, "curve", *coords)
        .select(*sites.columns)
        .withColumns(cartesian_m(*coords))
    )
    schema = z_ordered.withColumn("reach", F.lit(0.0)).schema
    cell_size = F.expr("pow(4, ceil(log(4, 2 * reach)))")
    return z_ordered.mapInArrow(add_radius, schema).withColumn("cell_size", cell_size)


def _search_radius_bounds(
    sites: pa.RecordBatch, keys: Sequence[str], min_rows: int
) -> np.ndarray:
    """Return the radius per site that covers `min_rows` rows from nearby sites in Z-order."""
    indices = np.arange(sites.num_rows)[:, None] + np.arange(
        -2 * min_rows, 2 * min_rows + 1
    )
    clipped_indices = indices.clip(0, sites.num_rows - 1)
    is_valid = indices == clipped_indices
    for key in keys:
        values = sites[key].to_numpy()
        is_valid &= values[clipped_indices] == values[:, None]
    member_counts = (
        pc.list_value_length(sites["members"]).to_numpy()[clipped_indices] * is_valid
    )
    axes = [sites[axis].to_numpy() for axis in _AXES]
    distances = np.sqrt(
        sum((axis[clipped_indices] - axis[:, None]) ** 2 for axis in axes)
    )
    order = distances.argsort(axis=1)
    has_min_rows = (
        np.take_along_axis(member_counts, order, axis=1).cumsum(axis=1) >= min_rows
    )
    return np.where(
        has_min_rows, np.take_along_axis(distances, order, axis=1), np.inf
    ).min(axis=1)


def _join_sites_within_radius(sites: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each site to every site (`other`) within its search radius, including itself.

    All sites are indexed at every cell size in use. For grids with few probing sites, the probes
    are broadcast so that the index rows of those grids are never shuffled.
    """
    site_counts = dict(sites.groupBy("cell_size").count().collect())
    max_broadcast_sites = (
        get_size_limit(sites.sparkSession, MAX_BROADCAST_BYTES) / _PROBE_BYTES_PER_SITE
    )
    broadcast_sizes = [
        size
        for size, n in site_counts.items()
        if n * len(site_counts) <= max_broadcast_sites
    ]
    shuffle_sizes = [size for size in site_counts if size not in broadcast_sizes]
    join_keys = [*keys, *_CELL_COLUMNS]
    pairs = _build_grid_index(sites, keys, broadcast_sizes).join(
        F.broadcast(_build_grid_probes(sites, broadcast_sizes)), join_keys
    )
    if shuffle_sizes:
        pairs = pairs.union(
            _build_grid_index(sites, keys, shuffle_sizes).join(
                _build_grid_probes(sites, shuffle_sizes), join_keys
            )
        )
    distance_sq = " + ".join(
        f"({axis} - other.{axis}) * ({axis} - other.{axis})" for axis in _AXES
    )
    return pairs.filter(f"{distance_sq} <= reach * reach")


def _build_grid_index(
    sites: DataFrame, keys: Sequence[str], cell_sizes: list[float]
) -> DataFrame:
    other = F.struct("longitude", "latitude", *_AXES, "members").alias("other")
    sizes = F.explode(F.lit(cell_sizes).cast("array<double>")).alias("cell_size")
    cell_cols = {
        f"cell_{axis}": F.expr(f"floor(other.{axis} / cell_size)") for axis in _AXES
    }
    return sites.select(*keys, other, sizes).withColumns(cell_cols)


def _build_grid_probes(sites: DataFrame, cell_sizes: list[float]) -> DataFrame:
    probes = sites.filter(F.col("cell_size").isin(cell_sizes)).drop("members")
    for axis in _AXES:
        min_cell, max_cell = (
            f"floor(({axis} {sign} reach) / cell_size)" for sign in "-+"
        )
        probes = probes.selectExpr(
            "*", f"explode(sequence({min_cell}, {max_cell})) AS cell_{axis}"
        )
    return probes
