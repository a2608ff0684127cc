"""Layers cut at the borders of a grid, so that shapes meet cell by cell.

A metro or a lake that meets thousands of places would be one hot join key, and a whole layer sent
to every executor would grow with the layer. Here every shape is first cut into one piece per grid
cell. Pieces join the places whose boxes cover their cell and are clipped to these boxes, so no row
is larger than a cell and no key has more rows than a cell has places, whatever the sizes of the
layers. Pieces of one shape share the cut between them point by point. Read together by the
even-odd rule the cut cancels, and they are the shape again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaframe.functions import geo_arrow, planar
from areaframe.functions.geo_arrow import GEOMETRY_DDL
from areaframe.functions.geometry_columns import bounds, cells
from areaframe.operators.spatial import spread

CELL = 0.25  # degrees; a power of two, so that cell borders are exact
BOX = ("min_x", "min_y", "max_x", "max_y")
PAD = 1e-6  # of a box, so that its edges touch nothing inside


def _clip(rings: list[np.ndarray], axis: int, low: float, high: float) -> list[np.ndarray]:
    box = [-np.inf, -np.inf, np.inf, np.inf]
    box[axis], box[axis + 2] = low, high
    return planar.clip_shape_to_box([rings], box)


def _strips(rings: list[np.ndarray], axis: int, first: int, last: int, cell: float) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The parts of a region in strips ``first`` to ``last``, by halving, so each point is touched a few times only."""
    if first == last or not rings:
        if rings:
            yield first, rings
        return
    middle = (first + last + 1) // 2
    yield from _strips(_clip(rings, axis, -np.inf, middle * cell), axis, first, middle - 1, cell)
    yield from _strips(_clip(rings, axis, middle * cell, np.inf), axis, middle, last, cell)


def cut(shape, cell: float = CELL) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """(column, row, rings) of a shape's part in every grid cell that it reaches into."""
    box = planar.shape_bounds(shape)
    if box is None:
        return
    first_x, first_y, last_x, last_y = (int(np.floor(v / cell)) for v in box)
    for x, strip in _strips(planar.shape_rings(shape), 0, first_x, last_x, cell):
        for y, rings in _strips(strip, 1, first_y, last_y, cell):
            yield x, y, rings


def cell_pieces(layer: DataFrame, keep: list[str], cell: float = CELL) -> DataFrame:
    """One row per shape and grid cell: ``keep``, cell, the piece's box and its geometry. Empty shapes have no piece."""
    kinds = {c: layer.schema[c].dataType.simpleString() for c in keep}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers, boxes, pieces = [], [], [], []
            for row, shape in enumerate(geo_arrow.decode(batch.column("geometry"))):
                for x, y, rings in cut(shape, cell):
                    rows.append(row)
                    numbers.append(x * 2**31 + y)
                    pieces.append([[r] for r in rings])
                    boxes.append(planar.shape_bounds(pieces[-1]))
            columns = [batch.column(c).take(pa.array(rows, pa.int64())) for c in keep]
            columns += [pa.array(numbers, pa.int64()), *(pa.array([b[i] for b in boxes], pa.float64()) for i in range(4))]
            yield pa.RecordBatch.from_arrays([*columns, geo_arrow.encode(pieces)], names=[*keep, "cell", *BOX, "geometry"])

    ddl = ", ".join([*(f"`{c}` {kind}" for c, kind in kinds.items()), "cell long", *(f"{b} double" for b in BOX), f"geometry {GEOMETRY_DDL}"])
    # dealt out first: a layer of large shapes may be stored in one small file, which one task would cut
    return spread(layer.select(*keep, "geometry")).mapInArrow(run, ddl)


def _clip_to_target(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boxes = np.column_stack([batch.column(f"t_{b}").to_numpy(zero_copy_only=False) for b in BOX])
        shapes = [[[r] for r in rings] for rings in planar.clip_shapes_to_boxes(geo_arrow.decode(batch.column("geometry")), boxes)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), geo_arrow.encode(shapes)], names=[*batch.schema.names[:2], "geometry"])


def pieces_near(targets: DataFrame, layer: DataFrame, target_id: str, layer_id: str, keys: list[str] | None = None, cell: float = CELL) -> DataFrame:
    """(target_id, layer_id, geometry): the parts of ``layer`` in or next to the box of each target, a row per cell.

    Both have a geometry, and rows meet only where ``keys`` are equal. All pieces of a pair together
    are the layer's shape clipped to the target's box, which is padded so that the clip touches no target.
    """
    keys = keys or []
    box = bounds("geometry")
    pad = PAD * F.greatest(box["max_x"] - box["min_x"], box["max_y"] - box["min_y"], F.lit(1.0))
    padded = {f"t_{b}": box[b] - pad if b.startswith("min") else box[b] + pad for b in BOX}
    reached = (
        targets.select(target_id, *keys, *[v.alias(k) for k, v in padded.items()])
        .where("t_min_x IS NOT NULL")
        .withColumn("cell", F.explode(cells(*padded, cell)))
    )
    meets = F.expr("min_x <= t_max_x AND t_min_x <= max_x AND min_y <= t_max_y AND t_min_y <= max_y")
    # the size of a layer does not tell that of its pieces, so they are never sent whole to the executors
    met = reached.join(cell_pieces(layer, [layer_id, *keys], cell).hint("merge"), [*keys, "cell"]).where(meets)
    kinds = [f"`{c}` {met.schema[c].dataType.simpleString()}" for c in (target_id, layer_id)]
    return spread(met.select(target_id, layer_id, *padded, "geometry")).mapInArrow(_clip_to_target, ", ".join([*kinds, f"geometry {GEOMETRY_DDL}"]))
