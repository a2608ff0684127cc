"""Shapes cut at grid cells, against whole shapes; all shapes are made up for the test."""

import numpy as np
import pytest

from areaframe.functions import geo_arrow
from areaframe.functions import planar as P
from areaframe.operators.cells import CELL, cell_pieces, cut
from areaframe.plans.boundaries import overlaps_with_metros


def star(rng, x, y, size, points):
    angles = np.sort(rng.uniform(0, 2 * np.pi, points))
    reach = size * rng.uniform(0.3, 1, points)
    return [[P.close_ring(np.column_stack([x + reach * np.cos(angles), y + reach * np.sin(angles)]))]]


def square(x, y, size):
    return [[np.array([[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]], float)]]


def test_pieces_are_disjoint_and_make_the_shape_again():
    rng = np.random.default_rng(2)
    for shape in [star(rng, 3.1, -7.9, 1.3, 60), square(1, 1, 1), star(rng, 0, 0, 0.01, 9), square(0.1, 0.1, 3)]:
        pieces = list(cut(shape))
        areas = [P.region_area([[r] for r in rings]) for _, _, rings in pieces]
        assert sum(areas) == pytest.approx(P.region_area(shape), rel=1e-9)
        for x, y, rings in pieces:
            low, high = np.vstack(rings).min(0), np.vstack(rings).max(0)
            assert (low >= np.array([x, y]) * CELL).all() and (high <= np.array([x + 1, y + 1]) * CELL).all()
        whole = P.region([[r] for _, _, rings in pieces for r in rings])
        assert P.ring_formula_area(whole) == pytest.approx(P.region_area(shape), rel=1e-9) and len(whole) == 1
    assert list(cut([])) == []


def test_overlaps_and_contact_across_cell_borders(spark):
    rng = np.random.default_rng(4)
    places = {"left": square(0.75, 0, 0.25), "corner": square(-0.5, -0.5, 0.5), "wide": square(-1, -1, 2.6), "far": square(9, 9, 1), "none": []}
    places |= {f"p{i}": star(rng, *rng.uniform(-1, 3, 2), 0.4, 12) for i in range(25)}
    metros = {"east": square(1, 0, 2), "origin": square(0, 0, 0.125), "big": star(rng, 1, 1, 3, 200)}

    def frame(shapes, name):
        points = [(k, [[[(float(x), float(y)) for x, y in ring] for ring in poly] for poly in s]) for k, s in shapes.items()]
        return spark.createDataFrame(points, f"{name} string, geometry {geo_arrow.GEOMETRY_DDL}")

    rows = overlaps_with_metros(frame(places, "place_2020_id"), frame(metros, "cbsa_2020_id"), with_shape=True, with_touch=True).collect()
    found = {(r.place_2020_id, r.cbsa_2020_id): r for r in rows}
    assert len(found) == len(rows)
    for p, shape in places.items():
        for m, metro in metros.items():
            area = P.intersection_areas(shape, [metro])[0] if shape else 0
            if area > 1e-12:
                assert found[p, m].overlap_area == pytest.approx(area, rel=1e-9) and found[p, m].meets
            elif (p, m) in found:
                assert found[p, m].overlap_area <= 1e-12
    assert found["left", "east"].meets and found["corner", "origin"].meets  # along an edge, and at one point
    assert not any(r.meets for (p, _), r in found.items() if p in ("far", "none"))


def test_a_layer_in_one_file_is_cut_by_many_tasks(spark):
    shapes = geo_arrow.encode([square(k, 0, 0.9) for k in range(20)]).to_pylist()
    layer = spark.createDataFrame([(str(k), s) for k, s in enumerate(shapes)], f"id string, geometry {geo_arrow.GEOMETRY_DDL}").coalesce(1)
    pieces = cell_pieces(layer, ["id"])
    assert pieces.select("id").distinct().count() == 20
    assert pieces.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
