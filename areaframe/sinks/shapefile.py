"""Zipped ESRI shapefiles (polygon layers), written and read inside Spark tasks.

An archive holds ``.shp`` (polygon records), ``.shx`` (record index),
``.dbf`` (attributes, UTF-8, declared in ``.cpg``) and ``.prj`` (WGS84).
Attribute names are limited to 10 characters, so :func:`short_field_names`
maps column names to unique short names by a fixed rule.
"""

from __future__ import annotations

import io
import math
import struct
import zipfile

import numpy as np

from areaframe.functions.planar import close_ring, ring_signed_area

# Coordinate system file content for WGS84 longitude/latitude in degrees.
WGS84_PRJ = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)
POLYGON_TYPE = 5
NULL_TYPE = 0
FIELD_LIMIT = 10


def short_field_names(columns: list[str]) -> list[tuple[str, str]]:
    """(column, field) pairs: the first 10 characters, and on a clash the first
    8 followed by a two-digit counter, so every field is unique."""
    used: set[str] = set()
    out = []
    for col in columns:
        ascii_name = col.encode("ascii", "replace").decode("ascii")
        name = ascii_name[:FIELD_LIMIT]
        k = 1
        while name.lower() in used:
            name = f"{ascii_name[: FIELD_LIMIT - 2]}{k:02d}"
            k += 1
        used.add(name.lower())
        out.append((col, name))
    return out


# --- writing -----------------------------------------------------------------------------


def _shape_parts(shape):
    """Rings in the format's orientation: shells clockwise, holes counter-clockwise."""
    rings = []
    for poly in shape:
        for i, ring in enumerate(poly):
            r = close_ring(ring)
            if len(r) < 4:
                continue
            clockwise = ring_signed_area(r) < 0
            want_cw = i == 0
            rings.append(r if clockwise == want_cw else r[::-1])
    return rings


def _record(shape) -> bytes:
    rings = _shape_parts(shape)
    if not rings:
        return struct.pack("<i", NULL_TYPE)
    pts = np.vstack(rings)
    box = (pts[:, 0].min(), pts[:, 1].min(), pts[:, 0].max(), pts[:, 1].max())
    starts = np.cumsum([0] + [len(r) for r in rings[:-1]]).astype("<i4")
    return (
        struct.pack("<i4d2i", POLYGON_TYPE, *box, len(rings), len(pts))
        + starts.tobytes()
        + np.ascontiguousarray(pts, dtype="<f8").tobytes()
    )


def _header(file_words: int, box) -> bytes:
    return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, file_words) + struct.pack("<2i8d", 1000, POLYGON_TYPE, *box, 0, 0, 0, 0)


def _number_text(v, width: int) -> bytes:
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return b" " * width
    text = repr(float(v)) if isinstance(v, float) else str(int(v))
    if len(text) > width:
        raise ValueError(f"{text} is longer than the {width} characters of a number field")
    return text.rjust(width).encode("ascii")


def _dbf(columns, kinds, rows) -> bytes:
    """dBase III table; ``kinds`` are 'C' (text), 'N' (whole number) or 'F' (double)."""
    widths = []
    for i, kind in enumerate(kinds):
        if kind == "C":
            longest = max([len((r[i] or "").encode("utf-8")) for r in rows] + [1])
            if longest > 254:
                raise ValueError(f"field {columns[i][1]} holds a text of {longest} bytes; shapefiles hold 254 at most")
            widths.append(longest)
        else:
            widths.append(24)
    header_len = 32 + 32 * len(columns) + 1
    record_len = 1 + sum(widths)
    out = io.BytesIO()
    out.write(struct.pack("<4BIHH20x", 3, 124, 1, 1, len(rows), header_len, record_len))
    for (_, field), kind, width in zip(columns, kinds, widths):
        decimals = 15 if kind == "F" else 0
        out.write(struct.pack("<11sc4xBB14x", field.encode("ascii"), (b"C" if kind == "C" else b"N"), width, decimals))
    out.write(b"\r")
    for r in rows:
        out.write(b" ")
        for v, kind, width in zip(r, kinds, widths):
            if kind == "C":
                raw = (v or "").encode("utf-8")
                out.write(raw + b" " * (width - len(raw)))
            else:
                out.write(_number_text(v, width))
    out.write(b"\x1a")
    return out.getvalue()


def archive_bytes(base: str, columns: list[tuple[str, str]], kinds: list[str], rows: list[tuple], shapes: list) -> bytes:
    """A zip archive with ``base``.shp/.shx/.dbf/.prj/.cpg for the given rows."""
    records = [_record(s) for s in shapes]
    boxes = [s for s in shapes if _shape_parts(s)]
    if boxes:
        pts = np.vstack([np.vstack(_shape_parts(s)) for s in boxes])
        box = (pts[:, 0].min(), pts[:, 1].min(), pts[:, 0].max(), pts[:, 1].max())
    else:
        box = (0.0, 0.0, 0.0, 0.0)
    shp = io.BytesIO()
    shx = io.BytesIO()
    offset = 50
    body_shp, body_shx = [], []
    for n, rec in enumerate(records, start=1):
        words = len(rec) // 2
        body_shp.append(struct.pack(">2i", n, words) + rec)
        body_shx.append(struct.pack(">2i", offset, words))
        offset += 4 + words
    shp.write(_header(offset, box))
    shp.write(b"".join(body_shp))
    shx.write(_header(50 + 4 * len(records), box))
    shx.write(b"".join(body_shx))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(f"{base}.shp", shp.getvalue())
        z.writestr(f"{base}.shx", shx.getvalue())
        z.writestr(f"{base}.dbf", _dbf(columns, kinds, rows))
        z.writestr(f"{base}.prj", WGS84_PRJ)
        z.writestr(f"{base}.cpg", "UTF-8")
    return out.getvalue()


# --- reading -----------------------------------------------------------------------------


def _read_shp(data: bytes):
    shapes = []
    pos = 100
    while pos + 8 <= len(data):
        _, words = struct.unpack_from(">2i", data, pos)
        pos += 8
        rec = data[pos : pos + 2 * words]
        pos += 2 * words
        (kind,) = struct.unpack_from("<i", rec, 0)
        if kind == NULL_TYPE:
            shapes.append([])
            continue
        nparts, npts = struct.unpack_from("<2i", rec, 36)
        starts = np.frombuffer(rec, dtype="<i4", count=nparts, offset=44)
        pts = np.frombuffer(rec, dtype="<f8", count=2 * npts, offset=44 + 4 * nparts).reshape(-1, 2).astype(np.float64)
        bounds = list(starts) + [npts]
        rings = [pts[bounds[i] : bounds[i + 1]] for i in range(nparts)]
        shapes.append(group_rings(rings))
    return shapes


def group_rings(rings):
    """Clockwise rings are shells; each counter-clockwise ring is a hole of the smallest shell around it."""
    from areaframe.functions.planar import point_in_rings

    shells = [r for r in rings if ring_signed_area(r) <= 0]
    holes = [r for r in rings if ring_signed_area(r) > 0]
    polys = [[s] for s in shells]
    for h in holes:
        px, py = (h[0, 0] + h[1, 0]) / 2, (h[0, 1] + h[1, 1]) / 2
        best, best_area = None, math.inf
        for i, s in enumerate(shells):
            a = abs(ring_signed_area(s))
            if a < best_area and point_in_rings(px, py, [s]):
                best, best_area = i, a
        if best is None:
            polys.append([h])
        else:
            polys[best].append(h)
    return polys


def _read_dbf(data: bytes, encoding: str):
    n, header_len, record_len = struct.unpack_from("<IHH", data, 4)
    fields = []
    pos = 32
    while data[pos] != 0x0D:
        name = data[pos : pos + 11].split(b"\x00")[0].decode("ascii")
        kind = chr(data[pos + 11])
        width = data[pos + 16]
        fields.append((name, kind, width))
        pos += 32
    rows = []
    for i in range(n):
        start = header_len + i * record_len + 1
        vals = {}
        off = start
        for name, kind, width in fields:
            raw = data[off : off + width]
            off += width
            if kind == "C":
                vals[name] = raw.decode(encoding).rstrip(" ")
            else:
                text = raw.decode("ascii").strip()
                vals[name] = text if text else None
        rows.append(vals)
    return [f[0] for f in fields], rows


def read_archive(data: bytes):
    """(field names, attribute rows, shapes) of the first shapefile in a zip archive."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = z.namelist()
        shp_name = sorted(n for n in names if n.lower().endswith(".shp"))[0]
        base = shp_name[:-4]
        encoding = "utf-8"
        cpg = [n for n in names if n.lower() == f"{base}.cpg".lower()]
        if cpg:
            encoding = z.read(cpg[0]).decode("ascii").strip() or "utf-8"
        shapes = _read_shp(z.read(shp_name))
        field_names, rows = _read_dbf(z.read(f"{base}.dbf"), encoding)
    return field_names, rows, shapes
