"""Boundary jobs against brute force: every water feature and metro, no grid, no clipping."""

import os

import numpy as np
import pytest

from areaframe.functions import planar as P
from areaframe.functions import shape_checks as V
from areaframe.plans import boundaries
from tests.conftest import data_root


def _shape(geom):
    return [[np.array([[p["x"], p["y"]] for p in ring]) for ring in poly] for poly in geom]


def _load(spark, d, name):
    return spark.read.parquet(os.path.join(d, f"{name}.parquet")).collect()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def test_drying_matches_brute_force(spark, tables):
    places = _load(spark, tables, "place_shapes")
    water = _load(spark, tables, "water_areas")
    got = {r.place_2020_id: r for r in boundaries.water_erased_places(spark, tables).collect()}
    assert len(got) == len(places)
    for p in places:
        same = [_shape(w.geometry) for w in water if w.STATEFP == p.STATEFP]
        shape = _shape(p.geometry)
        _, after = P.difference(shape, same)
        r = got[p.GEOID]
        assert abs(r.area_before - P.region_area(shape)) <= 1e-9 * r.area_before + 1e-15
        assert abs(r.area_after - after) <= 1e-9 * max(after, 1e-9) + 1e-13
        assert r.area_after <= r.area_before
        assert r.fully_erased == (after <= 1e-15)


def test_clean_boundaries_are_valid_and_close_to_dried(spark, tables):
    places = {p.GEOID: p for p in _load(spark, tables, "place_shapes")}
    water = _load(spark, tables, "water_areas")
    clean = boundaries.clean_place_boundaries(spark, tables).collect()
    for r in clean:
        out = _shape(r.geometry)
        assert V.is_valid(out), r.place_2020_id
        for poly in out:
            assert P.ring_signed_area(poly[0]) > 0
            assert all(P.ring_signed_area(h) < 0 for h in poly[1:])
        p = places[r.place_2020_id]
        dried, _ = P.difference(_shape(p.geometry), [_shape(w.geometry) for w in water if w.STATEFP == p.STATEFP])
        assert dried, r.place_2020_id
        edges = np.vstack([np.column_stack([ring[:-1], ring[1:]]) for poly in dried for ring in poly])
        pts = np.vstack([ring for poly in out for ring in poly])
        a, b = edges[:, :2], edges[:, 2:]
        d = b - a
        t = np.clip(((pts[:, None, :] - a[None]) * d[None]).sum(-1) / (d * d).sum(-1)[None], 0, 1)
        dist = np.linalg.norm(pts[:, None, :] - (a[None] + t[..., None] * d[None]), axis=-1).min(axis=1)
        assert dist.max() <= 0.001 + 1e-9, r.place_2020_id


def test_assignment_matches_brute_force(spark, tables):
    clean = boundaries.clean_place_boundaries(spark, tables).collect()
    metros = _load(spark, tables, "metro_shapes")
    got = {r.place_2020_id: r for r in boundaries.place_metro_assignment(spark, tables).collect()}
    expected = {}
    for c in clean:
        shape = _shape(c.geometry)
        areas = P.intersection_areas(shape, [_shape(m.geometry) for m in metros])
        best = max(areas) if len(areas) else 0.0
        if best <= 1e-12:
            continue
        tied = sorted(m.GEOID for m, a in zip(metros, areas) if a >= best * (1 - 1e-9))
        expected[c.place_2020_id] = (tied[0], best)
    assert set(got) == set(expected)
    for pid, (metro, area) in expected.items():
        assert got[pid].cbsa_2020_id == metro
        assert abs(got[pid].overlap_area - area) <= 1e-9 * area


def test_drying_many_lakes_in_chunks():
    import pyarrow as pa

    from areaframe.functions import geo_arrow

    # a made-up square place holding 100 small lakes, more than one erase chunk
    place = [[np.array([[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]], float)]]
    lakes = [[[np.array([[i + 0.2, j + 0.2], [i + 0.6, j + 0.2], [i + 0.6, j + 0.6], [i + 0.2, j + 0.6], [i + 0.2, j + 0.2]], float)]]
             for i in range(10) for j in range(10)]
    places = pa.table({"GEOID": ["1"], "NAMELSAD": ["x"], "STUSPS": ["S"], "STATEFP": ["01"], "geometry": geo_arrow.encode([place])})
    pieces = pa.table({"GEOID": ["1"] * 100, "hydro_id": list(range(100)), "geometry": geo_arrow.encode(lakes)})
    out = boundaries._dry_group(places, pieces).to_pylist()[0]
    assert abs(out["area_before"] - 100) < 1e-9 and abs(out["area_after"] - 84) < 1e-9
    assert out["water_features"] == 100 and not out["fully_erased"]
    shape = _shape(out["geometry"])
    assert V.is_valid(shape) and sum(len(p) - 1 for p in shape) == 100


def test_many_places_are_dried_together():
    import pyarrow as pa

    from areaframe.functions import geo_arrow

    def square(x, size):
        return [[np.array([[x, 0], [x + size, 0], [x + size, size], [x, size], [x, 0]], float)]]

    # made-up places, of which the second has a lake
    ids = ["1", "2", "3"]
    places = pa.table({"GEOID": ids, "NAMELSAD": ids, "STUSPS": ids, "STATEFP": ids, "geometry": geo_arrow.encode([square(0, 1), square(2, 1), []])})
    pieces = pa.table({"GEOID": ["2"], "hydro_id": [7], "geometry": geo_arrow.encode([square(2, 0.5)])})
    out = boundaries._dry_group(places, pieces).to_pylist()
    assert [(r["place_2020_id"], r["area_after"], r["water_features"], r["fully_erased"]) for r in out] == [
        ("1", 1.0, 0, False), ("2", 0.75, 1, False), ("3", 0.0, 0, True)
    ]


def test_a_valid_ring_needs_no_overlay():
    rng = np.random.default_rng(4)
    for points in range(3, 40):
        angles = np.sort(rng.uniform(0, 2 * np.pi, points))[:: rng.choice([1, -1])]
        ring = P.close_ring(np.column_stack([np.cos(angles), np.sin(angles)]) * rng.uniform(1, 1.2, (points, 1)))
        (got,), valid = V.checked_region([[ring]])
        assert valid and np.array_equal(got[0], P.region([[ring]])[0][0])
