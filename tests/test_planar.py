"""Polygon kernel: hand-worked cases, an independent overlap formula and area laws."""

import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from areaframe.functions import planar as P
from areaframe.functions import shape_checks as V


def box(x0, y0, x1, y1):
    return [[np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]], float)]]


def poly(*pts):
    a = np.array(pts, float)
    return [[np.vstack([a, a[:1]])]]


HAND_CASES = [
    (poly((0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4)), box(0.5, 0.5, 3, 3), 2.25),
    ([[box(0, 0, 4, 4)[0][0], box(1, 1, 3, 3)[0][0][::-1]]], box(0, 0, 2, 4), 6.0),
    (poly((2, 0), (4, 2), (2, 4), (0, 2)), box(0.5, 0.5, 3.5, 3.5), 7.0),
    (box(0, 0, 1, 1) + box(2, 0, 3, 1), box(0.5, 0, 2.5, 1), 1.0),
    (poly((0, 0), (4, 0), (0, 4)), poly((0, 0), (4, 0), (0, 4)), 8.0),
    (poly((0, 0), (4, 0), (4, 4)), poly((0, 0), (4, 0), (0, 4)), 4.0),
    (box(0, 0, 1, 1), box(0, 1, 1, 2), 0.0),
    (poly((-84.1, 38.1), (-83.3, 38.1), (-83.3, 38.7)), poly((-84.1, 38.1), (-83.3, 38.7), (-83.9, 38.9)), 0.0),
]


def edge_pair_overlap(a, b):
    """Overlap area from pairs of non-vertical edges (an independent formula for valid,
    shell-counter-clockwise shapes): -1/2 * sum s * w * gap over x-overlapping edge pairs."""

    def edges(shape):
        out = []
        for p in shape:
            for i, r in enumerate(p):
                r = P.close_ring(r)
                area = P.ring_signed_area(r)
                if (i == 0 and area < 0) or (i > 0 and area > 0):
                    r = r[::-1]
                out += [(r[k], r[k + 1]) for k in range(len(r) - 1) if r[k][0] != r[k + 1][0]]
        return out

    total = 0.0
    for p0, p1 in edges(a):
        for q0, q1 in edges(b):
            lo = max(min(p0[0], p1[0]), min(q0[0], q1[0]))
            hi = min(max(p0[0], p1[0]), max(q0[0], q1[0]))
            if hi <= lo:
                continue
            s = np.sign(p1[0] - p0[0]) * np.sign(q1[0] - q0[0])

            def y(e, x):
                return e[0][1] + (x - e[0][0]) * (e[1][1] - e[0][1]) / (e[1][0] - e[0][0])

            d0, d1 = y((p0, p1), lo) - y((q0, q1), lo), y((p0, p1), hi) - y((q0, q1), hi)
            if d0 * d1 >= 0:
                gap = (abs(d0) + abs(d1)) / 2
            else:
                gap = (d0 * d0 + d1 * d1) / (2 * (abs(d0) + abs(d1)))
            total += s * (hi - lo) * gap
    return -0.5 * total


def test_hand_worked_overlaps():
    for a, b, want in HAND_CASES:
        shape, area = P.intersection(a, b)
        assert abs(area - want) < 1e-12
        assert abs(P.intersection_areas(a, [b])[0] - want) < 1e-12
        assert V.is_valid(shape)


def test_overlaps_agree_with_edge_pair_formula():
    for a, b, want in HAND_CASES[:6]:
        assert abs(edge_pair_overlap(a, b) - want) < 1e-9


def test_union_of_two_boxes_is_one_polygon():
    u = P.union([box(0, 0, 2, 2), box(1, 1, 3, 3)])
    assert len(u) == 1 and abs(P.ring_formula_area(u) - 7) < 1e-12 and V.is_valid(u)


def test_bow_tie_is_invalid_and_repairs_to_two_triangles():
    bow = poly((0, 0), (2, 2), (2, 0), (0, 2))
    ok, reason = V.validity(bow)
    assert not ok and reason
    fixed, changed = V.repair(bow)
    assert changed and len(fixed) == 2 and abs(P.ring_formula_area(fixed) - 2) < 1e-12
    again, changed2 = V.repair(fixed)
    assert not changed2 and again is fixed


def test_thinning_drops_a_near_collinear_vertex():
    sq = poly((0, 0), (0.5, 0.0005), (1, 0), (1, 1), (0, 1))
    out = V.thin_shape(sq, 0.001)
    assert V.point_count(out) == 5 and V.is_valid(out)


def test_difference_with_hole_and_island():
    donut = [[box(0, 0, 10, 10)[0][0], box(2, 2, 8, 8)[0][0][::-1]], box(4, 4, 6, 6)[0]]
    assert abs(P.region_area(donut) - 68) < 1e-12
    dried, area = P.difference(donut, [box(-1, -1, 11, 1)])
    assert abs(area - (68 - 10)) < 1e-12 and V.is_valid(dried)


def test_clip_keeps_region_inside_box():
    ring = poly((0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4))
    clipped = [[r] for r in P.clip_shape_to_box(ring, (0.5, 0.5, 3, 3))]
    assert abs(P.region_area(clipped) - 2.25) < 1e-12


coords = st.floats(min_value=-5, max_value=5, allow_nan=False).map(lambda v: round(v, 3))


@st.composite
def rect(draw):
    x0, x1 = sorted([draw(coords), draw(coords)])
    y0, y1 = sorted([draw(coords), draw(coords)])
    return box(x0, y0, x1 + 0.01, y1 + 0.01)


@st.composite
def star(draw):
    n = draw(st.integers(min_value=3, max_value=9))
    cx, cy = draw(coords), draw(coords)
    angles = np.sort(np.array([draw(st.floats(0, 2 * np.pi)) for _ in range(n)]))
    radii = [draw(st.floats(0.2, 3)) for _ in range(n)]
    # vertices at the fixed 6-decimal precision of boundary files
    pts = [(round(cx + r * np.cos(t), 6), round(cy + r * np.sin(t), 6)) for r, t in zip(radii, angles)]
    return poly(*pts)


@settings(max_examples=400, deadline=None)
@given(rect() | star(), rect() | star())
def test_intersection_plus_difference_is_area(a, b):
    whole = P.region_area(a)
    _, inter = P.intersection(a, b)
    _, rest = P.difference(a, [b])
    assert abs(inter + rest - whole) < 1e-9 * max(1.0, whole)


@settings(max_examples=40, deadline=None)
@given(st.lists(rect(), min_size=1, max_size=5))
def test_union_area_bounds(shapes):
    u = P.union(shapes)
    total = sum(P.region_area(s) for s in shapes)
    area = P.ring_formula_area(u)
    assert area <= total + 1e-9 and area >= max(P.region_area(s) for s in shapes) - 1e-9
    assert V.is_valid(u)


@settings(max_examples=40, deadline=None)
@given(star())
def test_repair_is_idempotent_and_keeps_area(s):
    fixed, _ = V.repair(s)
    assert V.is_valid(fixed)
    assert abs(P.ring_formula_area(fixed) - P.region_area(s)) < 1e-9
    again, changed = V.repair(fixed)
    assert not changed


@settings(max_examples=60, deadline=None)
@given(st.lists(rect() | star(), min_size=2, max_size=5))
def test_slab_index_gives_the_same_parities(shapes):
    dense = P.Arrangement([P.shape_rings(s) for s in shapes])
    old = P.SLAB_MIN
    try:
        P.SLAB_MIN = 0
        slab = P.Arrangement([P.shape_rings(s) for s in shapes])
    finally:
        P.SLAB_MIN = old
    if dense.empty:
        assert slab.empty
        return
    assert np.array_equal(dense.plus, slab.plus)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(rect() | star(), min_size=1, max_size=4), min_size=2, max_size=6))
def test_groups_overlaid_at_once_are_as_overlaid_alone(groups):
    groups = [[P.shape_rings(s) for s in shapes] for shapes in groups] + [[]]
    old = P.SLAB_MIN
    try:
        P.SLAB_MIN = 10**9  # every ray meets every piece
        alone = [P.Arrangement(operands) for operands in groups]
    finally:
        P.SLAB_MIN = old
    for one, other in zip(alone, P.arrangements(groups), strict=True):
        assert one.empty == other.empty
        if not one.empty:
            assert all(np.array_equal(getattr(one, f), getattr(other, f)) for f in ("verts", "a", "b", "member", "plus", "minus", "cross"))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(rect() | star(), rect()), min_size=1, max_size=6))
def test_shapes_clipped_at_once_are_as_clipped_alone(pairs):
    shapes = [s for s, _ in pairs] + [[], [[r for p, _ in pairs for r in p[0]]]]
    boxes = [P.shape_bounds(b) for _, b in pairs] + [(0, 0, 1, 1), (0, 0, 2, 2)]
    for shape, box_, rings in zip(shapes, boxes, P.clip_shapes_to_boxes(shapes, np.array(boxes)), strict=True):
        alone = P.clip_shape_to_box(shape, box_)
        assert len(alone) == len(rings) and all(map(np.array_equal, alone, rings))


def test_many_small_groups_share_the_array_work(monkeypatch):
    calls = []
    split = P._split_records
    monkeypatch.setattr(P, "_split_records", lambda *edges: calls.append(1) or split(*edges))
    pairs = [[P.shape_rings(box(i, 0, i + 2, 2)), P.shape_rings(box(i + 1, 1, i + 3, 3))] for i in range(500)]
    areas = [arr.area(lambda p: p[:, 0] & p[:, 1]) for arr in P.arrangements(pairs)]
    assert np.allclose(areas, 1) and len(calls) == 1


def test_union_of_many_shapes_folds_in_chunks():
    squares = [box(i, j, i + 1.5, j + 1.5) for i in range(0, 20, 2) for j in range(0, 20, 2)]
    u = P.union(squares)
    # 100 overlapping-free 1.5 squares in a 2-grid: each 2.25, no overlaps
    assert abs(P.ring_formula_area(u) - 225) < 1e-9 and len(u) == 100 and V.is_valid(u)
    chain = [box(i, 0, i + 2, 1) for i in range(70)]
    c = P.union(chain)
    assert len(c) == 1 and abs(P.ring_formula_area(c) - 71) < 1e-9


def test_many_holes_find_their_shells_without_comparing_all():
    def square(x, y, size, turn=1):
        return np.array([(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)], float)[::turn]

    side = 110
    spots = [(4 * x, 4 * y) for x in range(side) for y in range(side)]
    rings = [square(-1, -1, 4 * side + 1)] + [square(x, y, 3, -1) for x, y in spots]
    rings += [square(x + 0.5, y + 0.5, 2) for x, y in spots] + [square(x + 1, y + 1, 1, -1) for x, y in spots]
    start = time.process_time()
    shape = P.nest_rings(rings)
    assert time.process_time() - start < 30
    assert len(shape[0]) == side**2 + 1 and all(len(p) == 2 and (p[1][0] - p[0][0] < 1.6).all() for p in shape[1:])


def test_area_within_boxes_needs_no_overlay():
    def box(x0, y0, x1, y1):
        return np.array([(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)], float)

    frame = [[box(0, 0, 4, 4), box(1, 1, 3, 3)[::-1]]]
    assert P.area_in_boxes(frame, [box(-1, -1, 2, 5), box(2, -1, 3, 5)]) == 8
    assert P.area_in_boxes(frame, []) == 0
    # boxes that overlap, a box with a hole and a triangle are left to the overlay
    assert P.area_in_boxes(frame, [box(-1, -1, 2, 5), box(1, -1, 3, 5)]) is None
    assert P.area_in_boxes(frame, [box(-1, -1, 5, 5), box(1, 1, 2, 2)]) is None
    assert P.area_in_boxes(frame, [np.array([(0, 0), (4, 0), (0, 4), (0, 0)], float)]) is None
