"""Dissolves by cancelled borders against unions of whole shapes; all shapes are made up for the test."""

import numpy as np
import pytest

from areaframe.functions import geo_arrow
from areaframe.functions import planar as P
from areaframe.functions import shape_checks as V
from areaframe.operators.dissolve import dissolve
from tests.test_cells import square, star


def _shape(geom):
    return [[np.array([[p["x"], p["y"]] for p in ring]) for ring in poly] for poly in geom]


def test_union_equals_that_of_whole_shapes(spark):
    rng = np.random.default_rng(8)
    groups = {
        "tiles": [square(x / 2, y / 2, 0.5) for x in range(6) for y in range(6) if (x, y) != (2, 3)],  # shared borders, and a hole
        "stars": [star(rng, *rng.uniform(0, 3, 2), 0.6, 20) for _ in range(40)],
        "apart": [square(0, 0, 0.1), square(0.25, 0.25, 0.25), square(5.1, 5.1, 0.3), []],
        "corner": [square(0, 0, 0.25), square(0.25, 0.25, 0.25)],
        "empty": [[]],
        "again": [star(rng, 1, 1, 0.9, 30)] * 3,
    }
    rows = [(g, [[[(float(x), float(y)) for x, y in ring] for ring in poly] for poly in s]) for g, shapes in groups.items() for s in shapes]
    found = {r.state: r for r in dissolve(spark.createDataFrame(rows, f"state string, geometry {geo_arrow.GEOMETRY_DDL}"), ["state"]).collect()}
    assert set(found) == set(groups)
    for name, shapes in groups.items():
        got, want = _shape(found[name].geometry), P.union(shapes)
        assert found[name].features == len(shapes)
        assert P.ring_formula_area(got) == pytest.approx(P.ring_formula_area(want), rel=1e-9)
        assert [len(p) for p in sorted(got, key=len)] == [len(p) for p in sorted(want, key=len)]  # as many parts and holes
        if want:
            assert V.is_valid(got) and P.region_area([*got, *want]) < 1e-9
    tiles = _shape(found["tiles"].geometry)
    assert [len(ring) for ring in tiles[0]] == [5, 5]  # no points are left of the cells
    assert dissolve(spark.createDataFrame([], f"state string, geometry {geo_arrow.GEOMETRY_DDL}"), ["state"]).count() == 0
