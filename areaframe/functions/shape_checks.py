"""Validity tests and outline thinning for polygon shapes, run inside Spark tasks.

Valid means: every ring closed, at least 4 points and 3 distinct, not crossing
or touching itself except at its ends; holes inside their shell and not inside
one another; rings meet other rings at most at single points; polygons do not
overlap.  Orientation and repeated consecutive points do not matter, and the
empty shape is valid.

Most shapes have few points, so the array work is done for many shapes at once.
"""

from __future__ import annotations

import numpy as np

from areaframe.functions.planar import TOUCH, Shape, candidate_pairs, close_ring, region, regions, stitched

# problem kinds, in the order they are reported
NOT_CLOSED = "ring not closed"
TOO_FEW_POINTS = "ring has fewer than 4 points"
TOO_FEW_DISTINCT = "ring has fewer than 3 distinct points"
EMPTY_POLYGON = "polygon has no rings"
SELF_CROSSING = "ring crosses or touches itself"
RINGS_CROSS = "rings cross"
RINGS_OVERLAP = "rings share a segment"
HOLE_OUTSIDE = "hole outside its shell"
NESTED_HOLES = "hole inside another hole"
POLYGONS_OVERLAP = "polygons overlap"

POINTS_AT_ONCE = 20_000  # of the shapes whose edges are compared in one step, which bounds the memory


def _dedupe(ring: np.ndarray) -> np.ndarray:
    if len(ring) < 2:
        return ring
    keep = np.ones(len(ring), dtype=bool)
    keep[1:] = (ring[1:] != ring[:-1]).any(axis=1)
    return ring[keep]


def _encloses(points: np.ndarray) -> bool:
    """Whether there are at least 3 distinct points."""
    others = points[(points != points[0]).any(axis=1)]
    return len(others) > 1 and bool((others != others[0]).any())


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _on_segment(px, py, x0, y0, x1, y1):
    dx, dy = x1 - x0, y1 - y0
    length = np.hypot(dx, dy)
    t = ((px - x0) * dx + (py - y0) * dy) / (length * length)
    dist = np.abs((px - x0) * dy - (py - y0) * dx) / length
    return (dist <= TOUCH) & (t * length >= -TOUCH) & ((1 - t) * length >= -TOUCH)


def _contacts(rings: list[np.ndarray], owners: list[int]):
    """Pairs of edges that meet within the shapes that own the rings, classified, with their ring ids."""
    if not rings:
        return []
    edges = np.array([len(r) - 1 for r in rings])
    points = np.concatenate(rings)
    starts = np.delete(np.arange(len(points)), np.cumsum(edges + 1) - 1)
    (x0, y0), (x1, y1) = points[starts].T, points[starts + 1].T
    ring = np.repeat(np.arange(len(rings)), edges)
    position = np.arange(len(starts)) - np.repeat(np.cumsum(edges) - edges, edges)
    group = np.repeat(owners, edges)
    i, j = candidate_pairs(np.minimum(x0, x1), np.maximum(x0, x1), np.minimum(y0, y1), np.maximum(y0, y1), group=group)
    if len(i) == 0:
        return []
    ax0, ay0, ax1, ay1 = x0[i], y0[i], x1[i], y1[i]
    bx0, by0, bx1, by1 = x0[j], y0[j], x1[j], y1[j]
    la, lb = np.hypot(ax1 - ax0, ay1 - ay0), np.hypot(bx1 - bx0, by1 - by0)
    o1 = _orient(ax0, ay0, ax1, ay1, bx0, by0) / la
    o2 = _orient(ax0, ay0, ax1, ay1, bx1, by1) / la
    o3 = _orient(bx0, by0, bx1, by1, ax0, ay0) / lb
    o4 = _orient(bx0, by0, bx1, by1, ax1, ay1) / lb
    proper = (o1 * o2 < 0) & (o3 * o4 < 0) & (np.abs(o1) > TOUCH) & (np.abs(o2) > TOUCH) & (np.abs(o3) > TOUCH) & (np.abs(o4) > TOUCH)
    t1 = _on_segment(bx0, by0, ax0, ay0, ax1, ay1)
    t2 = _on_segment(bx1, by1, ax0, ay0, ax1, ay1)
    t3 = _on_segment(ax0, ay0, bx0, by0, bx1, by1)
    t4 = _on_segment(ax1, ay1, bx0, by0, bx1, by1)
    touch = t1 | t2 | t3 | t4
    collinear = (np.abs(o1) <= TOUCH) & (np.abs(o2) <= TOUCH)
    dxa, dya = ax1 - ax0, ay1 - ay0
    # overlap length of collinear pieces, measured along edge a
    ta = ((bx0 - ax0) * dxa + (by0 - ay0) * dya) / (la * la)
    tb = ((bx1 - ax0) * dxa + (by1 - ay0) * dya) / (la * la)
    ov = (np.minimum(1.0, np.maximum(ta, tb)) - np.maximum(0.0, np.minimum(ta, tb))) * la
    overlap = collinear & (ov > TOUCH)
    ri, rj = ring[i], ring[j]
    pi, pj, n = position[i], position[j], edges[ri]
    meet = proper | touch
    same = ri == rj
    d = np.abs(pi - pj)
    adjacent = same & ((d == 1) | (d == n - 1))
    # neighbours in a ring share one end; only folding back on each other is a problem
    self_bad = same & meet & (~adjacent | overlap)
    cross_bad = ~same & proper
    shared_bad = ~same & ~proper & meet & overlap
    out = [(SELF_CROSSING, ri[k], rj[k]) for k in np.nonzero(self_bad)[0]]
    out += [(RINGS_CROSS, ri[k], rj[k]) for k in np.nonzero(cross_bad)[0]]
    out += [(RINGS_OVERLAP, ri[k], rj[k]) for k in np.nonzero(shared_bad)[0]]
    return out


def _piece_middles(ring: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Middles of a ring's edges, each edge first cut where a corner of ``others`` lies on it.

    Rings that do not cross inside edges can still change sides where corners meet, so each
    piece lies wholly on one side of the others.
    """
    a, b = ring[:-1], ring[1:]
    corners = np.vstack([o[:-1] for o in others])
    corners = corners[((corners >= ring.min(0) - TOUCH) & (corners <= ring.max(0) + TOUCH)).all(1)]
    middles = [(a + b) / 2]
    if len(corners):
        on = _on_segment(corners[:, None, 0], corners[:, None, 1], a[:, 0], a[:, 1], b[:, 0], b[:, 1])
        for edge in np.flatnonzero(on.any(0)):
            cuts = np.vstack([a[edge], corners[on[:, edge]], b[edge]])
            cuts = cuts[np.argsort(np.hypot(*(cuts - a[edge]).T))]
            cuts = cuts[np.hypot(*np.diff(cuts, axis=0, prepend=np.inf).T) > TOUCH]
            middles[0][edge] = (cuts[0] + cuts[1]) / 2 if len(cuts) > 1 else middles[0][edge]
            middles.append((cuts[1:-1] + cuts[2:]) / 2)
    return np.vstack(middles)


def _inside(points: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Even-odd test of many points against one ring."""
    x0, y0, x1, y1 = *ring[:-1].T, *ring[1:].T
    rise = np.where(y1 == y0, 1.0, y1 - y0)
    out = np.zeros(len(points), bool)
    for start in range(0, len(points), 1000):
        px, py = points[start : start + 1000, :1], points[start : start + 1000, 1:]
        hit = ((y0 > py) != (y1 > py)) & (px < x0 + (py - y0) * (x1 - x0) / rise)
        out[start : start + 1000] = hit.sum(1) % 2 == 1
    return out


def _ring_problems(shape: Shape) -> tuple[list[tuple[str, int, int]], list[np.ndarray]]:
    """Problems that a ring has by itself, and the rings without repeated points."""
    found: list[tuple[str, int, int]] = []
    rings = []
    rid = 0
    for poly in shape:
        if len(poly) == 0:
            found.append((EMPTY_POLYGON, -1, -1))
        for r in poly:
            r = np.asarray(r, dtype=np.float64).reshape(-1, 2)
            if len(r) == 0 or not (r[0] == r[-1]).all():
                found.append((NOT_CLOSED, rid, rid))
            elif len(r) < 4:
                found.append((TOO_FEW_POINTS, rid, rid))
            elif not _encloses(r):
                found.append((TOO_FEW_DISTINCT, rid, rid))
            rings.append(_dedupe(r))
            rid += 1
    return found, rings


def problems_of_each(shapes: list[Shape]) -> list[list[tuple[str, int, int]]]:
    """:func:`problems` of every shape."""
    found, rings = map(list, zip(*map(_ring_problems, shapes))) if shapes else ([], [])
    sound = [s for s, own in enumerate(found) if not own]
    points = np.cumsum([sum(map(len, rings[s])) for s in sound])
    for step in np.split(np.array(sound, int), np.flatnonzero(np.diff(points // POINTS_AT_ONCE)) + 1):
        owners = [s for s in step for _ in rings[s]]
        first = dict(zip(reversed(owners), range(len(owners) - 1, -1, -1)))
        for kind, a, b in _contacts([r for s in step for r in rings[s]], owners):
            found[owners[a]].append((kind, int(a - first[owners[a]]), int(b - first[owners[a]])))
    for s in sound:
        if found[s]:
            found[s].sort(key=lambda t: [SELF_CROSSING, RINGS_CROSS, RINGS_OVERLAP].index(t[0]))
        elif len(rings[s]) > 1:
            found[s] = _misplaced(shapes[s], rings[s])
    return found


def problems(shape: Shape) -> list[tuple[str, int, int]]:
    """Every problem found, as (kind, ring id, other ring id); ring ids count rings in order."""
    return problems_of_each([shape])[0]


def _misplaced(shape: Shape, rings: list[np.ndarray]) -> list[tuple[str, int, int]]:
    """Rings that lie where they should not, in a shape whose rings do not cross."""
    found: list[tuple[str, int, int]] = []
    polys = []
    start = 0
    for poly in shape:
        polys.append(list(range(start, start + len(poly))))
        start += len(poly)
    boxes = [(r[:, 0].min(), r[:, 1].min(), r[:, 0].max(), r[:, 1].max()) for r in rings]

    def apart(a: int, b: int) -> bool:
        one, other = boxes[a], boxes[b]
        return one[2] < other[0] or other[2] < one[0] or one[3] < other[1] or other[3] < one[1]

    for ids in polys:
        shell, holes = ids[0], ids[1:]
        for h in holes:
            if apart(h, shell) or not _inside(_piece_middles(rings[h], [rings[shell]]), rings[shell]).all():
                found.append((HOLE_OUTSIDE, h, shell))
            for g in holes:
                if g != h and not apart(g, h) and _inside(_piece_middles(rings[h], [rings[g]]), rings[g]).any():
                    found.append((NESTED_HOLES, h, g))
    if found:
        return found
    for a, ida in enumerate(polys):
        for b, idb in enumerate(polys):
            if a == b or apart(ida[0], idb[0]):
                continue
            middles = _piece_middles(rings[ida[0]], [rings[i] for i in idb])
            covered = _inside(middles, rings[idb[0]])
            for hole in idb[1:]:
                covered &= ~_inside(middles, rings[hole])
            if covered.any():
                found.append((POLYGONS_OVERLAP, ida[0], idb[0]))
    return found


def validity(shape: Shape) -> tuple[bool, str | None]:
    found = problems(shape)
    return (not found, found[0][0] if found else None)


def is_valid(shape: Shape) -> bool:
    return not problems(shape)


def checked_regions(shapes: list[Shape]) -> list[tuple[Shape, bool]]:
    """:func:`region` of every shape, and whether it is known to be valid. A single valid ring needs no overlay."""
    single = [s for s, shape in enumerate(shapes) if len(shape) == 1 and len(shape[0]) == 1]
    valid = {s for s, found in zip(single, problems_of_each([shapes[s] for s in single])) if not found}
    overlaid = iter(regions([shape for s, shape in enumerate(shapes) if s not in valid]))
    return [
        ([[stitched(_dedupe(np.asarray(shape[0][0], dtype=np.float64)))]], True) if s in valid else (next(overlaid), False)
        for s, shape in enumerate(shapes)
    ]


def checked_region(shape: Shape) -> tuple[Shape, bool]:
    return checked_regions([shape])[0]


def repair(shape: Shape) -> tuple[Shape, bool]:
    """Valid shapes unchanged; invalid ones replaced by their even-odd region."""
    if is_valid(shape):
        return shape, False
    return region(shape), True


# --- thinning -----------------------------------------------------------------------------


def _seg_dist(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = np.clip(((px - ax) * dx + (py - ay) * dy) / np.where(l2 == 0, 1.0, l2), 0.0, 1.0)
    return np.hypot(px - (ax + t * dx), py - (ay + t * dy))


def _line_dist(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    l = np.hypot(dx, dy)
    return np.where(l == 0, np.hypot(px - ax, py - ay), np.abs((px - ax) * dy - (py - ay) * dx) / np.where(l == 0, 1.0, l))


def _farthest(distance: np.ndarray, first: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The largest distance in each stretch, and the first place that has it."""
    most = np.maximum.reduceat(distance, first)
    at = np.flatnonzero(distance == most[of])
    return most, at[np.diff(of[at], prepend=-1) > 0]


def thin_rings(rings: list[np.ndarray], tols: list[float]) -> list[np.ndarray]:
    """Douglas-Peucker on closed rings: indices of each ring's kept points (first point always kept)."""
    rings = [close_ring(r) for r in rings]
    result = [np.arange(max(len(r) - 1, 0)) for r in rings]
    long = [i for i, r in enumerate(rings) if len(r) > 4]
    if not long:
        return result
    qq = np.concatenate([rings[i] for i in long])
    size = np.array([len(rings[i]) for i in long])
    begin = np.cumsum(size) - size
    ring = np.repeat(np.arange(len(long)), size)
    tol = np.array([tols[i] for i in long])
    far = _farthest(np.hypot(*(qq - qq[begin[ring]]).T), begin, ring)[1]
    keep = np.zeros(len(qq), dtype=bool)
    keep[begin] = keep[far] = keep[begin + size - 1] = True
    start, end = np.concatenate([begin, far]), np.concatenate([far, begin + size - 1])
    # all stretches between kept points are split at their farthest point at once
    while (wide := end - start > 1).any():
        start, end = start[wide], end[wide]
        inner = end - start - 1
        first = np.cumsum(inner) - inner
        of = np.repeat(np.arange(len(start)), inner)
        idx = np.arange(len(of)) - first[of] + start[of] + 1
        most, at = _farthest(_seg_dist(*qq[idx].T, *qq[start[of]].T, *qq[end[of]].T), first, of)
        far_off = most > tol[ring[start]]
        mid = idx[at[far_off]]
        keep[mid] = True
        start, end = np.concatenate([start[far_off], mid]), np.concatenate([mid, end[far_off]])
    # a kept point whose input neighbours are both kept and that lies within
    # tolerance of the line through them adds nothing: drop it
    inside = np.flatnonzero(keep[:-2] & keep[1:-1] & keep[2:] & (ring[:-2] == ring[2:])) + 1
    ends = (*qq[inside].T, *qq[inside - 1].T, *qq[inside + 1].T)
    for i in inside[(_line_dist(*ends) <= tol[ring[inside]]) & (_seg_dist(*ends) <= tol[ring[inside]])]:
        if keep[i - 1] and keep[i + 1]:
            keep[i] = False
    for i, b, f, n in zip(long, begin, far, size):
        if f > b:  # otherwise all points are the same
            result[i] = _enclosing(rings[i][:-1], np.flatnonzero(keep[b : b + n - 1]), f - b)
    return result


def _enclosing(q: np.ndarray, kept: np.ndarray, far: int) -> np.ndarray:
    """``kept``, with the farthest dropped points restored until the ring encloses area."""
    if not _encloses(q[kept]):
        dropped = np.setdiff1d(np.arange(len(q)), kept)
        a, b = q[kept[0]], q[kept[-1]] if len(kept) > 1 else q[far]
        dist = _line_dist(q[dropped, 0], q[dropped, 1], a[0], a[1], b[0], b[1]) if len(dropped) else np.zeros(0)
        for k in np.argsort(-dist):
            kept = np.sort(np.append(kept, dropped[k]))
            if _encloses(q[kept]):
                break
    return kept


def _ring_from(q: np.ndarray, kept: np.ndarray) -> np.ndarray:
    pts = q[kept]
    return np.vstack([pts, pts[:1]])


def thin_shape(shape: Shape, tol: float) -> Shape:
    """Thin every ring at ``tol`` while keeping ring counts and not adding problems.

    A ring whose thinned form would cross itself or another ring, leave its
    shell or swallow another polygon keeps more points: its tolerance is
    reduced until the problem disappears, and after a few steps it keeps all
    points.
    """
    return thin_and_check([shape], tol, [None])[0][0]


def thin_and_check(shapes: list[Shape], tol: float, before: list[set | None]) -> list[tuple[Shape, list]]:
    """:func:`thin_shape` of every shape, plus the problems of the result (empty when valid).

    ``before`` are the problems of each input when already known (the empty set
    for a shape known to be valid), which may save a validity pass.
    """
    rings = [[close_ring(r) for poly in shape for r in poly] for shape in shapes]
    tols = [[tol] * len(own) for own in rings]
    out = [list(own) for own in rings]
    before, result = list(before), [None] * len(shapes)

    def thin(which: list[tuple[int, int]]) -> None:
        kept = thin_rings([rings[s][r] for s, r in which], [tols[s][r] for s, r in which])
        for (s, r), k in zip(which, kept):
            out[s][r] = _ring_from(rings[s][r][:-1], k)

    def check(which: list[int]) -> None:
        current = []
        for s in which:
            left = iter(out[s])
            current.append([[next(left) for _ in poly] for poly in shapes[s]])
        for s, shape, found in zip(which, current, problems_of_each(current)):
            result[s] = shape, found

    thin([(s, r) for s, own in enumerate(rings) for r in range(len(own)) if len(own[r]) > 4])
    todo = list(range(len(shapes)))
    for _ in range(12):
        check(todo)
        worse = {}
        for s in todo:
            found = result[s][1]
            if found and before[s] is None:
                before[s] = set(problems(shapes[s]))
            if bad := {r for k, a, b in found if (k, a, b) not in before[s] for r in (a, b) if r >= 0}:
                worse[s] = bad
        again = []
        for s, bad in worse.items():
            for r in bad:
                tols[s][r] /= 4.0
                if tols[s][r] < tol * 1e-3:
                    out[s][r] = rings[s][r]
                else:
                    again.append((s, r))
        thin(again)
        todo = list(worse)
        if not todo:
            return result
    for s in todo:
        out[s] = rings[s]
    check(todo)
    return result


def point_count(shape: Shape) -> int:
    return int(sum(len(r) for poly in shape for r in poly))
