"""Geospatial column expressions, using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def has_coordinates() -> Column:
    """Check that `longitude` and `latitude` are valid. The source sends (0, 0) for no location."""
    return F.expr(
        "abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude != 0 OR latitude != 0)"
    )


def haversine_distance_m(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the haversine distance between two points in metres; exactly 0 for equal points."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def cartesian_m(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Return Earth-centred `x`, `y` and `z` in metres, avoiding pole and date line edge cases."""
    lon = F.radians(longitude)
    lat = F.radians(latitude)
    axis_distance = F.cos(lat) * EARTH_RADIUS_M
    return {
        "x": axis_distance * F.cos(lon),
        "y": axis_distance * F.sin(lon),
        "z": F.sin(lat) * EARTH_RADIUS_M,
    }


def z_order(longitude: Column, latitude: Column) -> Column:
    """Return the point's Z-order (Morton) code, at a resolution of about two centimetres."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        quantized = F.floor((degrees + 180) * ((2**31 - 1) / 360))
        return F.conv(F.bin(quantized), 4, 10).cast("long")

    return spread_bits(longitude) * 2 + spread_bits(latitude)


def grid_cell(degrees: Column, cell_microdegrees: Column | int) -> Column:
    """Return the grid cell index along one axis, after rounding to whole microdegrees."""
    return F.floor(F.round(degrees * 1_000_000) / cell_microdegrees).cast("int")


def explode_neighbour_offsets() -> Column:
    """Generate nine rows of `dx` and `dy` offsets, covering a cell and its eight neighbours."""
    offsets = ", ".join(
        f"named_struct('dx', {dx}, 'dy', {dy})"
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
    )
    return F.expr(f"inline(array({offsets}))")
