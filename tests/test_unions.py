"""Dissolves and metro remainders against brute force over whole layers."""

import os

import numpy as np
import pytest

from areaframe.functions import planar as P
from areaframe.functions import shape_checks as V
from areaframe.functions.geo_arrow import GEOMETRY_DDL
from areaframe.plans import mapping, unions
from tests.conftest import data_root


def _shape(geom):
    return [[np.array([[p["x"], p["y"]] for p in ring]) for ring in poly] for poly in geom]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def test_state_water_union_matches_brute_force(spark, tables):
    water = spark.read.parquet(os.path.join(tables, "water_areas.parquet")).collect()
    got = {r.state: r for r in unions.state_water_union(spark, tables).collect()}
    by_state = {}
    for w in water:
        by_state.setdefault(w.STATEFP, []).append(_shape(w.geometry))
    assert set(got) == set(by_state)
    for state, shapes in by_state.items():
        merged = P.union(shapes)
        r = got[state]
        assert r.features == len(shapes)
        assert abs(r.union_area - P.ring_formula_area(merged)) <= 1e-9 * max(r.union_area, 1e-12)
        assert r.union_area <= sum(P.region_area(s) for s in shapes) + 1e-12
        assert V.is_valid(_shape(r.geometry))


def test_mapped_places_union_matches_brute_force(spark, tables):
    layer = mapping.map_layer(spark, tables).collect()
    got = {r.state: r for r in unions.mapped_places_union(spark, tables).collect()}
    groups = {"ALL": [_shape(r.geometry) for r in layer]}
    for r in layer:
        groups.setdefault(r.place_2020_id[:2], []).append(_shape(r.geometry))
    assert set(got) == set(groups)
    for state, shapes in groups.items():
        area = P.ring_formula_area(P.union(shapes))
        assert got[state].places == len(shapes)
        assert abs(got[state].union_area - area) <= 1e-9 * max(area, 1e-12)
        assert V.is_valid(_shape(got[state].geometry))
    assert got["ALL"].union_area <= sum(v.union_area for k, v in got.items() if k != "ALL") + 1e-12


def test_metro_remainder_matches_brute_force(spark, tables):
    layer = [_shape(r.geometry) for r in mapping.map_layer(spark, tables).dropDuplicates(["place_2020_id"]).collect()]
    metros = spark.read.parquet(os.path.join(tables, "metro_shapes.parquet")).collect()
    got = {r.cbsa_2020_id: r for r in unions.metro_remainder(spark, tables).collect()}
    for m in metros:
        ms = _shape(m.geometry)
        touching = any(P.intersection_areas(ms, [p])[0] > 1e-12 for p in layer)
        if touching:
            assert m.GEOID in got
        if m.GEOID in got:
            _, area = P.difference(ms, layer)
            r = got[m.GEOID]
            assert abs(r.remainder_area - area) <= 1e-9 * max(area, 1e-9)
            assert V.is_valid(_shape(r.geometry))


def test_remainders_of_overlapping_metros(spark):
    def box(x0, y0, x1, y1):
        return [[[(float(x), float(y)) for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]]]

    metros = [("1", "A", box(0, 0, 2, 1)), ("2", "B", box(0, 0, 1, 1)), ("3", "C", box(5, 5, 6, 6)), ("4", "D", box(2, 0, 3, 1))]
    places = [("p", box(0, 0, 1, 1)), ("q", box(0.5, 0, 1.5, 1)), ("r", box(0.5, 0, 1.5, 1)), ("s", [])]
    out = unions.remainders(
        spark.createDataFrame(metros, f"cbsa_2020_id string, cbsa_name string, geometry {GEOMETRY_DDL}"),
        spark.createDataFrame(places, f"place_key string, geometry {GEOMETRY_DDL}"),
    )
    # a covered metro keeps its row; those that meet no place have none
    assert {r.cbsa_2020_id: (r.remainder_area, len(r.geometry)) for r in out.collect()} == {"1": (0.5, 1), "2": (0.0, 0)}
    # the pieces are overlaid once, not again to count them
    assert out._jdf.queryExecution().optimizedPlan().toString().count("_uncovered_edges") == 1
