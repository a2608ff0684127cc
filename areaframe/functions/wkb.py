"""Well-known binary (little-endian, 2D) for polygon shapes, batch at a time."""

from __future__ import annotations

import struct

import numpy as np

POLYGON = 3
MULTIPOLYGON = 6


def _polygon_bytes(poly) -> bytes:
    parts = [struct.pack("<BII", 1, POLYGON, len(poly))]
    for ring in poly:
        r = np.asarray(ring, dtype="<f8").reshape(-1, 2)
        parts.append(struct.pack("<I", len(r)))
        parts.append(r.tobytes())
    return b"".join(parts)


def encode(shape, multi: bool | None = None) -> bytes:
    """Polygon for one polygon, MultiPolygon otherwise (``multi`` forces the form)."""
    if multi is None:
        multi = len(shape) != 1
    if not multi:
        return _polygon_bytes(shape[0])
    return b"".join([struct.pack("<BII", 1, MULTIPOLYGON, len(shape))] + [_polygon_bytes(p) for p in shape])


def decode(data: bytes):
    """Polygon or MultiPolygon WKB (either byte order) to a shape."""
    view = memoryview(data)
    pos = 0

    def header():
        nonlocal pos
        order = view[pos]
        fmt = "<" if order == 1 else ">"
        (kind,) = struct.unpack_from(fmt + "I", view, pos + 1)
        pos += 5
        return fmt, kind

    def count(fmt):
        nonlocal pos
        (n,) = struct.unpack_from(fmt + "I", view, pos)
        pos += 4
        return n

    def polygon(fmt):
        nonlocal pos
        rings = []
        for _ in range(count(fmt)):
            n = count(fmt)
            pts = np.frombuffer(view[pos : pos + 16 * n], dtype=fmt + "f8").reshape(-1, 2).astype(np.float64)
            pos += 16 * n
            rings.append(pts)
        return rings

    fmt, kind = header()
    if kind == POLYGON:
        return [polygon(fmt)]
    if kind == MULTIPOLYGON:
        shape = []
        for _ in range(count(fmt)):
            f2, k2 = header()
            if k2 != POLYGON:
                raise ValueError(f"unexpected WKB part type {k2}")
            shape.append(polygon(f2))
        return shape
    raise ValueError(f"unsupported WKB geometry type {kind}")
