"""Overlays and other work on shapes as Spark jobs.

Spark has no spatial index, and a join on box overlap alone plans as a nested loop. Layers are
therefore cut at grid cells first and joined on the cell, see :mod:`areaframe.operators.cells`.
The exact work on each pair or group runs in Arrow-batched Python (``mapInArrow`` /
``applyInArrow``) with the kernels in :mod:`areaframe.functions.planar`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaframe.functions import geo_arrow, planar

BOX_COLS = ("min_x", "min_y", "max_x", "max_y")


def python_partitions(spark) -> int:
    """Partitions for Python-heavy steps: at least twice the cores, at least the shuffle width.

    Adaptive execution merges small shuffle partitions by bytes, which would put
    all of a geometry step's CPU work into one task; an explicit partition count
    keeps it spread over the cluster.
    """
    configured = spark.conf.get("spark.areaframe.pythonPartitions", None)
    if configured:
        return int(configured)
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2 * spark.sparkContext.defaultParallelism, shuffle)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` (by ``keys`` when given) to the width used for Python-heavy steps."""
    n = python_partitions(df.sparkSession)
    return df.repartition(n, *keys) if keys else df.repartition(n)


def _column(batch: pa.RecordBatch, name: str):
    return batch.column(batch.schema.get_field_index(name))


def segments_meet(rings_a, rings_b) -> bool:
    """Whether any edge of one ring set touches or crosses any edge of the other."""
    ea = planar._edges(rings_a, [0] * len(rings_a))
    eb = planar._edges(rings_b, [0] * len(rings_b))
    if len(ea) == 0 or len(eb) == 0:
        return False
    i, j = planar.candidate_pairs(
        np.minimum(ea[:, 0], ea[:, 2]), np.maximum(ea[:, 0], ea[:, 2]),
        np.minimum(ea[:, 1], ea[:, 3]), np.maximum(ea[:, 1], ea[:, 3]),
        same_set=False,
        minx2=np.minimum(eb[:, 0], eb[:, 2]), maxx2=np.maximum(eb[:, 0], eb[:, 2]),
        miny2=np.minimum(eb[:, 1], eb[:, 3]), maxy2=np.maximum(eb[:, 1], eb[:, 3]),
    )
    if len(i) == 0:
        return False
    a, b = ea[i], eb[j]
    tol = planar.TOUCH

    def orient(p0x, p0y, p1x, p1y, qx, qy):
        return (p1x - p0x) * (qy - p0y) - (p1y - p0y) * (qx - p0x)

    la = np.hypot(a[:, 2] - a[:, 0], a[:, 3] - a[:, 1])
    lb = np.hypot(b[:, 2] - b[:, 0], b[:, 3] - b[:, 1])
    o1 = orient(a[:, 0], a[:, 1], a[:, 2], a[:, 3], b[:, 0], b[:, 1]) / la
    o2 = orient(a[:, 0], a[:, 1], a[:, 2], a[:, 3], b[:, 2], b[:, 3]) / la
    o3 = orient(b[:, 0], b[:, 1], b[:, 2], b[:, 3], a[:, 0], a[:, 1]) / lb
    o4 = orient(b[:, 0], b[:, 1], b[:, 2], b[:, 3], a[:, 2], a[:, 3]) / lb

    def side_ok(u, v):
        return ((u <= tol) & (v >= -tol)) | ((u >= -tol) & (v <= tol))

    # boxes already overlap, so straddling both lines means the segments meet
    return bool(np.any(side_ok(o1, o2) & side_ok(o3, o4)))


def overlay_pairs(
    pairs: DataFrame,
    left_id: str,
    right_id: str,
    left_geom: str = "l_geometry",
    right_geom: str = "r_geometry",
    with_shape: bool = False,
    with_touch: bool = False,
    valid_left: bool = False,
) -> DataFrame:
    """Intersection area (and optionally shape, bounds and contact) of each pair of ids and geometries.

    ``valid_left`` says that left shapes are valid, with counter-clockwise shells and clockwise holes.
    """
    out_fields = [
        pa.field(left_id, pa.string()),
        pa.field(right_id, pa.string()),
        pa.field("overlap_area", pa.float64()),
    ]
    ddl = [f"{left_id} string", f"{right_id} string", "overlap_area double"]
    if with_shape:
        out_fields += [pa.field(c, pa.float64()) for c in BOX_COLS] + [pa.field("geometry", geo_arrow.GEOMETRY_TYPE)]
        ddl += [f"{c} double" for c in BOX_COLS] + [f"geometry {geo_arrow.GEOMETRY_DDL}"]
    if with_touch:
        out_fields.append(pa.field("meets", pa.bool_()))
        ddl.append("meets boolean")
    out_schema = pa.schema(out_fields)

    def run(batches):
        for batch in batches:
            lg = geo_arrow.decode(_column(batch, left_geom))
            lids = _column(batch, left_id).to_pylist()
            rids = _column(batch, right_id).to_pylist()
            rg = geo_arrow.decode(_column(batch, right_geom))
            left, right = [planar.shape_rings(g) for g in lg], [planar.shape_rings(g) for g in rg]
            in_boxes = [planar.area_in_boxes(g, r) if valid_left and not with_shape else None for g, r in zip(lg, right)]
            laid_over = planar.arrangements([pair for *pair, area in zip(left, right, in_boxes) if area is None])
            areas, shapes, bnds, meets = [], [], [], []

            def both(p):
                return p[:, 0] & p[:, 1]

            for lrings, rrings, area in zip(left, right, in_boxes):
                if area is None:
                    arr = next(laid_over)
                    area = arr.area(both)
                areas.append(area)
                if with_shape:
                    shp = [p for p in arr.shape(both)] if area > 0 else []
                    shapes.append(shp)
                    b = planar.shape_bounds(shp)
                    bnds.append(b if b else (None, None, None, None))
                if with_touch:
                    m = area > planar.TOUCH
                    if not m and lrings and rrings:
                        m = segments_meet(lrings, rrings)
                        if not m:
                            p0 = lrings[0][0]
                            q0 = rrings[0][0]
                            m = planar.point_in_rings(p0[0], p0[1], rrings) or planar.point_in_rings(q0[0], q0[1], lrings)
                    meets.append(bool(m))
            cols = [pa.array(lids, pa.string()), pa.array(rids, pa.string()), pa.array(areas, pa.float64())]
            if with_shape:
                for i in range(4):
                    cols.append(pa.array([b[i] for b in bnds], pa.float64()))
                cols.append(geo_arrow.encode(shapes))
            if with_touch:
                cols.append(pa.array(meets, pa.bool_()))
            yield pa.RecordBatch.from_arrays(cols, schema=out_schema)

    return pairs.select(left_id, right_id, left_geom, right_geom).mapInArrow(run, ", ".join(ddl))


def per_shape(df: DataFrame, keep_cols: list[str], fn, out_fields: list[tuple[str, pa.DataType, str]], geom: str = "geometry") -> DataFrame:
    """Run ``fn(shape) -> tuple`` on every row's geometry in Arrow batches.

    ``keep_cols`` are string columns passed through; ``out_fields`` are
    (name, Arrow type, Spark DDL type) of the values ``fn`` returns, where a
    geometry value is given as a shape.
    """
    schema = pa.schema([pa.field(c, pa.string()) for c in keep_cols] + [pa.field(n, t) for n, t, _ in out_fields])
    ddl = ", ".join([f"{c} string" for c in keep_cols] + [f"{n} {d}" for n, _, d in out_fields])

    def run(batches):
        for batch in batches:
            shapes = geo_arrow.decode(_column(batch, geom))
            results = [fn(s) for s in shapes]
            cols = [_column(batch, c) for c in keep_cols]
            for i, (_, typ, _) in enumerate(out_fields):
                vals = [r[i] for r in results]
                cols.append(geo_arrow.encode(vals) if typ == geo_arrow.GEOMETRY_TYPE else pa.array(vals, typ))
            yield pa.RecordBatch.from_arrays(cols, schema=schema)

    return spread(df.select(*keep_cols, geom)).mapInArrow(run, ddl)
