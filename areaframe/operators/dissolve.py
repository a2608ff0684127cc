"""Dissolving many polygons into one shape per group, by cancelling the borders they share.

Shapes are cut at grid cells, and the pieces of a group are merged cell by cell. Each merged cell is
handed on as directed boundary edges with the region on their left. Where two cells of a group
touch, their edges along the cell border run in opposite directions and cancel, so the last step
merges no areas: it drops these edges and strings the others together. It sees the outline that it
returns and a few edges per cell, never the shapes of its group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaframe.functions import geo_arrow, planar
from areaframe.functions.geo_arrow import GEOMETRY_DDL
from areaframe.operators.cells import CELL, cell_pieces
from areaframe.operators.spatial import spread


def boundary_edges(shape) -> np.ndarray:
    """Rows (x0, y0, x1, y1) along a valid shape's rings; the region lies on their left."""
    rings = [np.column_stack([r[:-1], r[1:]]) for r in planar.shape_rings(shape) if len(r) > 1]
    return np.concatenate(rings) if rings else np.zeros((0, 4))


def _cancel(edges: np.ndarray, axis: int) -> np.ndarray:
    """Edges on lines across ``axis`` without the stretches that run in both directions."""
    along = 1 - axis
    line, start, end = edges[:, axis], edges[:, along], edges[:, 2 + along]
    # how many edges run up less those that run down, between neighbouring ends on each line
    at = np.concatenate([np.column_stack([line, start]), np.column_stack([line, end])])
    points, place = np.unique(at, axis=0, return_inverse=True)
    change = np.bincount(place.ravel(), np.repeat([1.0, -1.0], len(edges)), len(points))
    net = np.cumsum(change)[:-1]
    left = np.flatnonzero(net)
    low, high = points[left, 1], points[left + 1, 1]
    out = np.empty((len(left), 4))
    out[:, axis] = out[:, 2 + axis] = points[left, 0]
    out[:, along], out[:, 2 + along] = np.where(net[left] > 0, [low, high], [high, low])
    return out


def _without_cut_points(ring: np.ndarray, cell: float) -> np.ndarray:
    """A ring without points on cell borders that lie between their neighbours in a straight line."""
    points = ring[:-1]
    before, after = np.roll(points, 1, 0), np.roll(points, -1, 0)
    step, span = points - before, after - before
    off = np.abs(step[:, 0] * span[:, 1] - step[:, 1] * span[:, 0]) > planar.TOUCH * np.hypot(*span.T)
    kept = points[off | (points % cell != 0).all(1)]
    return np.vstack([kept, kept[:1]]) if len(kept) > 2 else ring


def outline(edges: np.ndarray, cell: float = CELL):
    """The shape around which the edges of its cells run."""
    for axis in (0, 1):
        border = (edges[:, axis] == edges[:, 2 + axis]) & (edges[:, axis] % cell == 0)
        edges = np.concatenate([edges[~border], _cancel(edges[border], axis)])
    edges = planar._merge_close_vertices(edges)
    if not len(edges):
        return []
    points, place = np.unique(np.concatenate([edges[:, :2], edges[:, 2:]]), axis=0, return_inverse=True)
    place = place.ravel()
    shape = planar.assemble(points, place[: len(edges)], place[len(edges) :])
    return [[_without_cut_points(ring, cell) for ring in polygon] for polygon in shape]


def join_cells(edges: DataFrame, keys: list[str], cell: float = CELL) -> DataFrame:
    """The shape of each group, strung together from the boundary edges (``edges``) of its parts in single cells.

    ``keys`` are string columns; ``features`` is summed.
    """
    names = ", ".join(f"{k} string" for k in keys)

    def join(table: pa.Table) -> pa.Table:
        edges = table.column("edges").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
        return pa.Table.from_arrays(
            [*(table.column(k).combine_chunks()[:1] for k in keys), pa.array([pa.compute.sum(table.column("features")).as_py()], pa.int64()), geo_arrow.encode([outline(edges, cell)])],
            names=[*keys, "features", "geometry"],
        )

    return edges.groupBy(*keys).applyInArrow(join, f"{names}, features bigint, geometry {GEOMETRY_DDL}")


def group_sizes(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per group as ``features``, without edges, so that a group whose shapes are empty has a row too."""
    return df.groupBy(*keys).agg(F.count("*").alias("features")).withColumn("edges", F.array().cast("array<double>"))


def dissolve(df: DataFrame, keys: list[str], cell: float = CELL) -> DataFrame:
    """Union of ``geometry`` per ``keys``; ``features`` counts the input rows.

    ``keys`` are string columns.  Empty shapes count as features and add no area.
    """
    names = ", ".join(f"{k} string" for k in keys)

    def merge_cell(table: pa.Table) -> pa.Table:
        edges = boundary_edges(planar.union(geo_arrow.decode(table.column("geometry"))))
        return pa.Table.from_arrays(
            [*(table.column(k).combine_chunks()[:1] for k in keys), pa.array([0], pa.int64()), pa.array([edges.ravel()], pa.list_(pa.float64()))],
            names=[*keys, "features", "edges"],
        )

    pieces = cell_pieces(df, keys, cell).select(*keys, "cell", "geometry")
    edges = spread(pieces, *keys, "cell").groupBy(*keys, "cell").applyInArrow(merge_cell, f"{names}, features bigint, edges array<double>")
    return join_cells(edges.unionByName(group_sizes(df, keys)), keys, cell)
