"""Moving shapes between Arrow batches and the planar kernels.

The geometry column is ``array<array<array<struct<x:double,y:double>>>>``
(polygons, rings, points).  Batches are decoded through their offsets, so a
whole batch becomes NumPy arrays without a per-point Python object.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

GEOMETRY_DDL = "array<array<array<struct<x:double,y:double>>>>"
POINT_TYPE = pa.struct([("x", pa.float64()), ("y", pa.float64())])
GEOMETRY_TYPE = pa.list_(pa.list_(pa.list_(POINT_TYPE)))


def _lengths(arr) -> np.ndarray:
    return np.asarray(arr.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)


def decode(arr) -> list[list[list[np.ndarray]]]:
    """One shape per row; a null geometry decodes as the empty shape."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    row_len = _lengths(arr)
    polys = arr.flatten()
    poly_len = _lengths(polys)
    rings = polys.flatten()
    ring_len = _lengths(rings)
    pts = rings.flatten()
    x = np.asarray(pts.field("x").to_numpy(zero_copy_only=False), dtype=np.float64)
    y = np.asarray(pts.field("y").to_numpy(zero_copy_only=False), dtype=np.float64)
    xy = np.column_stack([x, y])
    ring_off = np.concatenate([[0], np.cumsum(ring_len)])
    poly_off = np.concatenate([[0], np.cumsum(poly_len)])
    row_off = np.concatenate([[0], np.cumsum(row_len)])
    out = []
    for i in range(len(row_len)):
        shape = []
        for p in range(row_off[i], row_off[i + 1]):
            shape.append([xy[ring_off[r] : ring_off[r + 1]] for r in range(poly_off[p], poly_off[p + 1])])
        out.append(shape)
    return out


def encode(shapes) -> pa.Array:
    row_off, poly_off, ring_off = [0], [0], [0]
    chunks = []
    for shape in shapes:
        for poly in shape:
            for ring in poly:
                ring = np.asarray(ring, dtype=np.float64).reshape(-1, 2)
                chunks.append(ring)
                ring_off.append(ring_off[-1] + len(ring))
            poly_off.append(poly_off[-1] + len(poly))
        row_off.append(row_off[-1] + len(shape))
    xy = np.vstack(chunks) if chunks else np.zeros((0, 2))
    pts = pa.StructArray.from_arrays([pa.array(xy[:, 0], pa.float64()), pa.array(xy[:, 1], pa.float64())], names=["x", "y"])
    rings = pa.ListArray.from_arrays(pa.array(ring_off, pa.int32()), pts)
    polys = pa.ListArray.from_arrays(pa.array(poly_off, pa.int32()), rings)
    return pa.ListArray.from_arrays(pa.array(row_off, pa.int32()), polys)
