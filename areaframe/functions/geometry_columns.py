"""Geometry column expressions that stay inside the JVM.

Counts, bounds, the ring-formula area, reprojection and grid cells are plain
higher-order array functions, so they run in whole-stage code generation
without a Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0  # spherical web mercator radius, metres


def _g(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def all_points(geom: Column | str) -> Column:
    return F.flatten(F.flatten(_g(geom)))


def parts(geom: Column | str) -> Column:
    return F.coalesce(F.size(_g(geom)), F.lit(0)).cast("int")


def ring_count(geom: Column | str) -> Column:
    return F.aggregate(_g(geom), F.lit(0), lambda acc, p: acc + F.size(p)).cast("int")


def point_count(geom: Column | str) -> Column:
    return F.coalesce(F.size(all_points(geom)), F.lit(0)).cast("bigint")


def is_empty(geom: Column | str) -> Column:
    return point_count(geom) == 0


def bounds(geom: Column | str) -> dict[str, Column]:
    pts = all_points(geom)
    return {
        "min_x": F.array_min(F.transform(pts, lambda p: p["x"])),
        "min_y": F.array_min(F.transform(pts, lambda p: p["y"])),
        "max_x": F.array_max(F.transform(pts, lambda p: p["x"])),
        "max_y": F.array_max(F.transform(pts, lambda p: p["y"])),
    }


def _ring_shoelace(ring: Column) -> Column:
    """|Shoelace area| about the ring's first point, which avoids cancellation."""
    n = F.size(ring)
    x0, y0 = ring[0]["x"], ring[0]["y"]
    terms = F.zip_with(
        F.slice(ring, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(ring, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0),
    )
    return F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) / 2.0)


def ring_formula_area(geom: Column | str) -> Column:
    """Sum over polygons of |shoelace(ring 0)| minus |shoelace| of the later rings."""
    per_poly = F.transform(
        _g(geom),
        lambda poly: F.aggregate(
            F.transform(poly, lambda r, i: F.when(i == 0, _ring_shoelace(r)).otherwise(-_ring_shoelace(r))),
            F.lit(0.0),
            lambda acc, a: acc + a,
        ),
    )
    return F.aggregate(per_poly, F.lit(0.0), lambda acc, a: acc + a)


def to_web_mercator(geom: Column | str) -> Column:
    """Degrees to spherical web mercator metres, point by point."""
    k = EARTH_RADIUS_M * math.pi / 180.0
    return F.transform(
        _g(geom),
        lambda poly: F.transform(
            poly,
            lambda ring: F.transform(
                ring,
                lambda p: F.struct(
                    (p["x"] * F.lit(k)).alias("x"),
                    (F.lit(EARTH_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + p["y"] * F.lit(math.pi / 360)))).alias("y"),
                ),
            ),
        ),
    )


def from_web_mercator(geom: Column | str) -> Column:
    k = EARTH_RADIUS_M * math.pi / 180.0
    return F.transform(
        _g(geom),
        lambda poly: F.transform(
            poly,
            lambda ring: F.transform(
                ring,
                lambda p: F.struct(
                    (p["x"] / F.lit(k)).alias("x"),
                    ((F.atan(F.exp(p["y"] / F.lit(EARTH_RADIUS_M))) * 2 - F.lit(math.pi / 2)) * F.lit(180 / math.pi)).alias("y"),
                ),
            ),
        ),
    )


def cells(min_x: str, min_y: str, max_x: str, max_y: str, size: float) -> Column:
    """Grid cells (as ``ix * 2^31 + iy`` longs) covered by a box."""
    ix = F.sequence(F.floor(F.col(min_x) / size), F.floor(F.col(max_x) / size))
    iy = F.sequence(F.floor(F.col(min_y) / size), F.floor(F.col(max_y) / size))
    return F.flatten(F.transform(ix, lambda i: F.transform(iy, lambda j: i * F.lit(2**31) + j)))


# Coordinate systems the jobs accept: NAD83 and WGS84 degrees (treated as the
# same, a metre-scale approximation) and spherical web mercator metres.
DEGREE_SYSTEMS = {"EPSG:4269", "EPSG:4326"}
MERCATOR = "EPSG:3857"


def reproject(geom: Column | str, source: str, target: str) -> Column:
    """Reproject between supported systems; any other system is refused."""
    src, dst = source.upper(), target.upper()
    if src in DEGREE_SYSTEMS and dst in DEGREE_SYSTEMS:
        return _g(geom)
    if src in DEGREE_SYSTEMS and dst == MERCATOR:
        return to_web_mercator(geom)
    if src == MERCATOR and dst in DEGREE_SYSTEMS:
        return from_web_mercator(geom)
    if src == dst == MERCATOR:
        return _g(geom)
    raise ValueError(f"unsupported coordinate systems: {source} -> {target}")
