"""Reprojection, thinning and repair on whole layers."""

import math
import os

import numpy as np
import pytest
from areaframe.functions.geometry_columns import from_web_mercator
from areaframe.plans import reports
from tests.conftest import data_root


def _shape(geom):
    return [[np.array([[p["x"], p["y"]] for p in ring]) for ring in poly] for poly in geom]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def test_web_mercator_formula_and_inverse(spark, tables):
    merc = reports.web_mercator_places(spark, tables)
    src = {r.GEOID: r.geometry for r in spark.read.parquet(os.path.join(tables, "place_shapes.parquet")).collect()}
    for r in merc.collect():
        for poly_in, poly_out in zip(src[r.GEOID], r.geometry):
            for ring_in, ring_out in zip(poly_in, poly_out):
                for p, q in zip(ring_in, ring_out):
                    assert abs(q.x - 6378137 * p.x * math.pi / 180) <= 1e-9 * abs(q.x) + 1e-9
                    assert abs(q.y - 6378137 * math.log(math.tan(math.pi / 4 + p.y * math.pi / 360))) <= 1e-9 * abs(q.y) + 1e-9
    back = {r.GEOID: r.g for r in merc.select("GEOID", from_web_mercator("geometry").alias("g")).collect()}
    for gid, geom in src.items():
        for poly_in, poly_back in zip(geom, back[gid]):
            for ring_in, ring_back in zip(poly_in, poly_back):
                for p, q in zip(ring_in, ring_back):
                    assert abs(p.x - q.x) <= 1e-12 * max(1.0, abs(p.x)) and abs(p.y - q.y) <= 1e-12 * max(1.0, abs(p.y))


def _is_subsequence(small, big):
    it = iter(map(tuple, big))
    return all(any(tuple(s) == b for b in it) for s in small)
