"""Planar polygon kernels that run inside Spark tasks on small groups of shapes.

A shape is a list of polygons, a polygon a list of rings, a ring an ``(n, 2)``
float array of closed points.  Every region is read by the even-odd rule over
all of its rings, whatever their orientation, so self-crossing or wrongly
oriented input is still well defined.

All boolean work (intersection, difference, union, repair) uses one method:

1. split every edge of every operand where it meets another edge;
2. for each distinct piece, find each operand's parity just left and just
   right of it by casting a ray from its midpoint;
3. keep the pieces where the wanted predicate differs between the two sides,
   directed so the result lies on their left;
4. stitch the kept pieces into rings, turning sharpest-right at shared
   vertices so rings that touch at a point come out separate.

Shells come out counter-clockwise and holes clockwise.  Areas are read
straight off the kept pieces, without stitching.

Precision: coordinates are fixed-precision degrees.  Vertices closer than
``TOUCH`` are merged before the overlay; features thinner than that (slivers
whose edges run within about 1e-12 degrees of each other) are below what the
parity test can resolve and may be dropped or kept whole.

The Spark jobs decide which shapes meet (grid-cell equi-joins) and clip big
neighbours to the target's box before calling these, so each call sees only
a bounded neighbourhood.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

# Distances below this many degrees count as touching.
TOUCH = 1e-12

Ring = np.ndarray
Polygon = list
Shape = list


# --- small helpers -------------------------------------------------------------


def close_ring(ring: np.ndarray) -> np.ndarray:
    ring = np.asarray(ring, dtype=np.float64).reshape(-1, 2)
    if len(ring) and not np.array_equal(ring[0], ring[-1]):
        ring = np.vstack([ring, ring[:1]])
    return ring


def ring_signed_area(ring: np.ndarray) -> float:
    """Shoelace area, taken about the ring's first point to avoid cancellation."""
    if len(ring) < 3:
        return 0.0
    x, y = ring[:, 0] - ring[0, 0], ring[:, 1] - ring[0, 1]
    return float(0.5 * (np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1])))


def shape_rings(shape: Shape) -> list[np.ndarray]:
    return [np.asarray(r, dtype=np.float64).reshape(-1, 2) for poly in shape for r in poly]


def shape_bounds(shape: Shape):
    pts = [r for r in shape_rings(shape) if len(r)]
    if not pts:
        return None
    allp = np.vstack(pts)
    return float(allp[:, 0].min()), float(allp[:, 1].min()), float(allp[:, 0].max()), float(allp[:, 1].max())


def ring_formula_area(shape: Shape) -> float:
    """Sum over polygons of |shell| minus |holes| by the shoelace formula."""
    total = 0.0
    for poly in shape:
        for i, r in enumerate(poly):
            a = abs(ring_signed_area(close_ring(r)))
            total += a if i == 0 else -a
    return total


def point_in_rings(px: float, py: float, rings: Sequence[np.ndarray]) -> bool:
    """Even-odd test of a point against a set of rings (boundary points undefined)."""
    inside = False
    for r in rings:
        r = close_ring(r)
        if len(r) < 4:
            continue
        x0, y0, x1, y1 = r[:-1, 0], r[:-1, 1], r[1:, 0], r[1:, 1]
        cross = (y0 <= py) != (y1 <= py)
        if not cross.any():
            continue
        xs = x0[cross] + (py - y0[cross]) * (x1[cross] - x0[cross]) / (y1[cross] - y0[cross])
        inside ^= bool(np.count_nonzero(xs > px) % 2)
    return inside


# --- edges and their meeting points -----------------------------------------------


def _edges(rings: Sequence[np.ndarray], ops: Sequence[int]):
    parts = []
    for ring, op in zip(rings, ops):
        r = close_ring(ring)
        if len(r) < 2:
            continue
        a, b = r[:-1], r[1:]
        keep = (a != b).any(axis=1)
        if keep.any():
            parts.append(np.column_stack([a[keep], b[keep], np.full(int(keep.sum()), op, dtype=np.float64)]))
    if not parts:
        return np.zeros((0, 5))
    return np.vstack(parts)


def candidate_pairs(minx, maxx, miny, maxy, *, same_set: bool = True, group=None, minx2=None, maxx2=None, miny2=None, maxy2=None):
    """Index pairs of boxes that overlap (closed), by a sort on min x.

    With ``same_set`` the pairs are (i, j), i != j, within one set, each once, and
    only within one ``group`` when groups are given;
    otherwise pairs between the first and the second set of boxes.
    """
    if same_set:
        n = len(minx)
        if n < 2:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        if group is not None:
            # ranks put the groups one after the other and keep the order within each
            rank = np.unique(np.concatenate([minx, maxx]), return_inverse=True)[1].reshape(2, n) + 2 * n * np.asarray(group)
            minx, maxx = rank
        order = np.argsort(minx, kind="stable")
        sminx = minx[order]
        hi = np.searchsorted(sminx, maxx[order], side="right")
        counts = np.maximum(hi - np.arange(n) - 1, 0)
        total = int(counts.sum())
        if total == 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        i_sorted = np.repeat(np.arange(n), counts)
        starts = np.cumsum(counts) - counts
        j_sorted = i_sorted + 1 + (np.arange(total) - np.repeat(starts, counts))
        a, b = order[i_sorted], order[j_sorted]
        m = (miny[a] <= maxy[b]) & (miny[b] <= maxy[a])
        return a[m], b[m]
    n2 = len(minx2)
    if len(minx) == 0 or n2 == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    order = np.argsort(minx2, kind="stable")
    sminx2 = minx2[order]
    hi = np.searchsorted(sminx2, maxx, side="right")
    counts = hi.astype(np.int64)
    total = int(counts.sum())
    if total == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    a = np.repeat(np.arange(len(minx)), counts)
    starts = np.cumsum(counts) - counts
    b = order[np.arange(total) - np.repeat(starts, counts)]
    m = (maxx2[b] >= minx[a]) & (miny[a] <= maxy2[b]) & (miny2[b] <= maxy[a])
    return a[m], b[m]


def _point_on_segment(px, py, x0, y0, x1, y1):
    """Whether points lie on segment interiors (farther than TOUCH from both ends), and where."""
    dx, dy = x1 - x0, y1 - y0
    length2 = dx * dx + dy * dy
    t = ((px - x0) * dx + (py - y0) * dy) / length2
    dist = np.abs((px - x0) * dy - (py - y0) * dx) / np.sqrt(length2)
    length = np.sqrt(length2)
    on = (dist <= TOUCH) & (t * length > TOUCH) & ((1.0 - t) * length > TOUCH)
    return on, t


def _edges_of_each(many: Sequence[Sequence[Sequence[np.ndarray]]]) -> np.ndarray:
    """Edges of the operands of each group, followed by their operand and their group."""
    found = [(np.asarray(r, dtype=np.float64).reshape(-1, 2), g, i) for g, operands in enumerate(many) for i, rings in enumerate(operands) for r in rings]
    found = [f for f in found if len(f[0])]
    if not found:
        return np.zeros((0, 6))
    rings, group, op = zip(*found)
    size = np.array([len(r) for r in rings])
    points = np.concatenate(rings)
    after = np.arange(1, len(points) + 1)
    after[np.cumsum(size) - 1] = np.cumsum(size) - size  # closes open rings; in closed ones this edge is a point
    edges = np.column_stack([points, points[after], np.repeat(op, size), np.repeat(group, size)])
    return edges[(points != points[after]).any(axis=1)]


def _distinct(group: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct point of each group, in order of group, x and y, and the number of each point."""
    order = np.lexsort((y, x, group))
    g, u, v = group[order], x[order], y[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (g[1:] != g[:-1]) | (u[1:] != u[:-1]) | (v[1:] != v[:-1])
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def _merge_close_vertices(E: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
    """Give vertices of a group that share a ``TOUCH``-sized grid cell one position, and drop
    edges that collapse to a point."""
    if len(E) == 0:
        return E
    points = np.concatenate([E[:, 0:2], E[:, 2:4]])
    group = np.zeros(len(E)) if group is None else group
    first, number = _distinct(np.concatenate([group, group]), *np.floor(points / TOUCH).T)
    merged = points[first][number]
    out = E.copy()
    out[:, 0:2], out[:, 2:4] = merged[: len(E)], merged[len(E) :]
    return out[(out[:, 0] != out[:, 2]) | (out[:, 1] != out[:, 3])]


def _snap_points(px, py, vx, vy, tol: float = 10 * TOUCH):
    """Move computed crossing points onto an existing vertex, or onto an earlier
    crossing, when one lies within ``tol``: three edges meeting at one point
    must share one vertex, not two that differ in the last bits."""
    cell = tol * 4
    index: dict[tuple[int, int], list[tuple[float, float]]] = {}

    def key(x, y):
        return int(np.floor(x / cell)), int(np.floor(y / cell))

    lo_x, hi_x, lo_y, hi_y = px.min() - cell, px.max() + cell, py.min() - cell, py.max() + cell
    near = (vx >= lo_x) & (vx <= hi_x) & (vy >= lo_y) & (vy <= hi_y)
    for x, y in zip(vx[near], vy[near]):
        index.setdefault(key(x, y), []).append((x, y))
    ox, oy = px.copy(), py.copy()
    for i in range(len(px)):
        kx, ky = key(px[i], py[i])
        best = None
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                for qx, qy in index.get((kx + dx, ky + dy), ()):
                    if abs(qx - px[i]) <= tol and abs(qy - py[i]) <= tol:
                        best = (qx, qy)
                        break
                if best:
                    break
            if best:
                break
        if best:
            ox[i], oy[i] = best
        else:
            index.setdefault((kx, ky), []).append((px[i], py[i]))
    return ox, oy


def _snap_in_groups(px, py, of, x0, y0, x1, y1, group):
    """:func:`_snap_points` within each group. Most crossings have nothing close by and stay as they are."""
    # groups side by side on one line, so that one sorted list tells what is close in x
    first = np.flatnonzero(np.diff(group, prepend=-1))
    low, high = np.minimum.reduceat(np.minimum(x0, x1), first), np.maximum.reduceat(np.maximum(x0, x1), first)
    move = np.zeros(group[-1] + 1)
    move[group[first]] = np.cumsum(high - low + 1) - high
    x, y = np.concatenate([x0 + move[group], px + move[of]]), np.concatenate([y0, py])
    order = np.argsort(x, kind="stable")
    near = 100 * TOUCH
    at = x[len(x0) :]
    start, end = np.searchsorted(x[order], at - near, "left"), np.searchsorted(x[order], at + near, "right")
    who = np.repeat(np.arange(len(px)), end - start)
    other = order[np.arange(len(who)) - np.repeat(np.cumsum(end - start) - end, end - start)]
    close = np.unique(who[(np.abs(y[other] - py[who]) <= near) & (other != who + len(x0))])
    px, py = px.copy(), py.copy()
    for g in np.unique(of[close]):
        own = close[of[close] == g]
        edges = slice(*np.searchsorted(group, [g, g + 1]))
        px[own], py[own] = _snap_points(px[own], py[own], np.concatenate([x0[edges], x1[edges]]), np.concatenate([y0[edges], y1[edges]]))
    return px, py


def _split_records(E: np.ndarray, group: np.ndarray):
    """Split parameters and points for every pair of meeting edges of one group."""
    x0, y0, x1, y1 = E[:, :4].T.copy()
    a, b = candidate_pairs(np.minimum(x0, x1), np.maximum(x0, x1), np.minimum(y0, y1), np.maximum(y0, y1), group=group)
    rec_e, rec_t, rec_x, rec_y = [], [], [], []
    if len(a):
        ax0, ay0, ax1, ay1 = x0[a], y0[a], x1[a], y1[a]
        bx0, by0, bx1, by1 = x0[b], y0[b], x1[b], y1[b]
        any_touch = np.zeros(len(a), dtype=bool)
        # an end of one edge lying inside the other splits the other there
        for (px, py), (s0x, s0y, s1x, s1y), target in (
            ((bx0, by0), (ax0, ay0, ax1, ay1), a),
            ((bx1, by1), (ax0, ay0, ax1, ay1), a),
            ((ax0, ay0), (bx0, by0, bx1, by1), b),
            ((ax1, ay1), (bx0, by0, bx1, by1), b),
        ):
            on, t = _point_on_segment(px, py, s0x, s0y, s1x, s1y)
            any_touch |= on
            rec_e.append(target[on])
            rec_t.append(t[on])
            rec_x.append(px[on])
            rec_y.append(py[on])
        # proper crossings split both edges at one shared point
        rx, ry = ax1 - ax0, ay1 - ay0
        sx, sy = bx1 - bx0, by1 - by0
        denom = rx * sy - ry * sx
        qpx, qpy = bx0 - ax0, by0 - ay0
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (qpx * sy - qpy * sx) / denom
            u = (qpx * ry - qpy * rx) / denom
        la, lb = np.hypot(rx, ry), np.hypot(sx, sy)
        shared_end = (
            ((ax0 == bx0) & (ay0 == by0))
            | ((ax0 == bx1) & (ay0 == by1))
            | ((ax1 == bx0) & (ay1 == by0))
            | ((ax1 == bx1) & (ay1 == by1))
        )
        proper = (
            (denom != 0)
            & ~any_touch
            & ~shared_end
            & (t * la > TOUCH)
            & ((1 - t) * la > TOUCH)
            & (u * lb > TOUCH)
            & ((1 - u) * lb > TOUCH)
        )
        px = ax0[proper] + t[proper] * rx[proper]
        py = ay0[proper] + t[proper] * ry[proper]
        # near-parallel lines give ill-conditioned crossings: keep only points
        # that really lie on both segments
        qx0, qy0, sx_, sy_ = bx0[proper], by0[proper], sx[proper], sy[proper]
        off_b = np.abs((px - qx0) * sy_ - (py - qy0) * sx_) / lb[proper]
        sane = off_b <= 1e3 * TOUCH
        if not sane.all():
            keep_idx = np.nonzero(proper)[0][sane]
            proper = np.zeros_like(proper)
            proper[keep_idx] = True
            px, py = px[sane], py[sane]
        if len(px):
            px, py = _snap_in_groups(px, py, group[a[proper]], x0, y0, x1, y1, group)
        rec_e += [a[proper], b[proper]]
        rec_t += [t[proper], u[proper]]
        rec_x += [px, px]
        rec_y += [py, py]
    n = len(E)
    idx = np.arange(n)
    rec_e += [idx, idx]
    rec_t += [np.zeros(n), np.ones(n)]
    rec_x += [x0, x1]
    rec_y += [y0, y1]
    return np.concatenate(rec_e), np.concatenate(rec_t), np.concatenate(rec_x), np.concatenate(rec_y)


SLAB_MIN = 64  # pieces of a group from which rays use its slabs instead of all pieces
PAIRS_AT_ONCE = 500_000  # rays and pieces compared in one step, which bounds the memory


def _crossed(qx, qy, q_group, q_self, x0, y0, x1, y1, group, bits):
    """The ``bits`` of all pieces of its group that a ray from (qx, qy) towards +x crosses, combined by exclusive or.

    Pieces are listed in horizontal slabs of their group by their y-range; a ray at
    height qy can only cross pieces listed in its own slab, so the work is about
    n * sqrt(n) instead of n * n. Pieces come in order of their groups.
    """
    out = np.zeros(len(qx), dtype=np.int64)
    if len(x0) == 0 or len(qx) == 0:
        return out
    lo, hi = np.minimum(y0, y1), np.maximum(y0, y1)
    first = np.flatnonzero(np.diff(group, prepend=-1))
    here = group[first]
    base, height, slabs = np.zeros(here[-1] + 1), np.ones(here[-1] + 1), np.ones(here[-1] + 1, dtype=np.int64)
    base[here] = np.minimum.reduceat(lo, first)
    size = np.diff(first, append=len(group))
    slabs[here] = np.where(size < SLAB_MIN, 1, np.sqrt(size))
    height[here] = (np.maximum.reduceat(hi, first) - base[here]) / slabs[here]
    height[height == 0] = 1.0
    start = np.cumsum(slabs) - slabs

    def slab(y, g):
        return np.clip((y - base[g]) / height[g], 0, slabs[g] - 1).astype(np.int64) + start[g]

    s_lo = slab(lo, group)
    span = slab(hi, group) - s_lo + 1
    edge_of = np.repeat(np.arange(len(x0)), span)
    slab_of = np.repeat(s_lo, span) + (np.arange(len(edge_of)) - np.repeat(np.cumsum(span) - span, span))
    edge_sorted = edge_of[np.argsort(slab_of, kind="stable")]
    listed = np.bincount(slab_of, minlength=int(slabs.sum()))
    before = np.cumsum(listed) - listed
    q_slab = slab(qy, q_group)
    steps = np.flatnonzero(np.diff(np.cumsum(listed[q_slab]) // PAIRS_AT_ONCE)) + 1
    right_end = np.maximum(x0, x1)
    for rays in np.split(np.arange(len(qx)), steps):
        many = listed[q_slab[rays]]
        qi = np.repeat(rays, many)
        ei = edge_sorted[np.arange(len(qi)) + np.repeat(before[q_slab[rays]] - np.cumsum(many) + many, many)]
        level = qy[qi]
        crosses = np.flatnonzero((y0[ei] <= level) != (y1[ei] <= level))
        qi, ei, level = qi[crosses], ei[crosses], level[crosses]
        xat = x0[ei] + (level - y0[ei]) * (x1[ei] - x0[ei]) / (y1[ei] - y0[ei])
        hit = (xat > qx[qi]) & (right_end[ei] > qx[qi]) & (ei != q_self[qi])
        qi, ei = qi[hit], ei[hit]
        if len(qi):
            runs = np.flatnonzero(np.diff(qi, prepend=-1))
            out[qi[runs]] = np.bitwise_xor.reduceat(bits[ei], runs)
    return out


POINTS_AT_ONCE = 20_000  # of the groups that are overlaid in one step, which bounds the memory
BITS = 62  # operands told apart by one whole number


def _pieces_of_each(many: Sequence[Sequence[Sequence[np.ndarray]]]) -> list[tuple]:
    """Points, pieces, operands bounded, parities, direction and cross products of every group; nothing for a group without edges."""
    made: list[tuple] = [()] * len(many)
    E = _edges_of_each(many)
    E = _merge_close_vertices(E, E[:, 5])
    if len(E) == 0:
        return made
    op, group = E[:, 4:].T.astype(np.int64)
    e, t, x, y = _split_records(E, group)
    order = np.lexsort((t, e))
    e, x, y = e[order], x[order] + 0.0, y[order] + 0.0
    piece = np.flatnonzero((e[1:] == e[:-1]) & ((x[1:] != x[:-1]) | (y[1:] != y[:-1])))
    owner, m = group[e[piece]], len(piece)
    ends = np.concatenate([piece, piece + 1])
    first, number = _distinct(np.concatenate([owner, owner]), x[ends], y[ends])
    V, of = np.column_stack([x[ends], y[ends]])[first], np.concatenate([owner, owner])[first]
    lo, hi = np.minimum(number[:m], number[m:]), np.maximum(number[:m], number[m:])
    ukey, uidx = np.unique(lo * len(V) + hi, return_inverse=True)
    k = max(map(len, many))
    # odd multiplicity per (piece, operand) makes the piece a boundary of that operand
    mk, mcount = np.unique(uidx.reshape(-1) * k + op[e[piece]], return_counts=True)
    odd = mk[mcount % 2 == 1]
    member = np.zeros((len(ukey), k), dtype=bool)
    member[odd // k, odd % k] = True
    live = member.any(axis=1)
    a, b, member = (ukey // len(V))[live], (ukey % len(V))[live], member[live]
    ax, ay, bx, by = *V[a].T, *V[b].T
    mx, my = (ax + bx) / 2, (ay + by) / 2
    # mostly-horizontal pieces cast their ray up (+y), the others to the right (+x)
    horizontal = np.abs(bx - ax) >= np.abs(by - ay)
    up, right = np.flatnonzero(horizontal), np.flatnonzero(~horizontal)
    plus = np.zeros(member.shape, dtype=bool)
    for s in range(0, k, BITS):
        place = np.arange(min(BITS, k - s))
        bits = member[:, s : s + BITS] @ (1 << place)
        crossed = np.zeros(len(a), dtype=np.int64)
        crossed[right] = _crossed(mx[right], my[right], of[a[right]], right, ax, ay, bx, by, of[a], bits)
        crossed[up] = _crossed(my[up], mx[up], of[a[up]], up, ay, ax, by, bx, of[a], bits)
        plus[:, s : s + BITS] = (crossed[:, None] >> place) & 1
    plus_is_left = np.where(horizontal, bx > ax, by < ay)
    # cross products about a local origin: the kept pieces form closed
    # boundaries, so the area does not depend on the origin, and a nearby
    # one avoids cancellation between large coordinates
    start = np.searchsorted(of, np.arange(len(many) + 1))
    origin = np.zeros((len(many), 2))
    origin[np.unique(of)] = np.minimum.reduceat(V, np.flatnonzero(np.diff(of, prepend=-1)))
    ox, oy = origin[of[a]].T
    cross = (ax - ox) * (by - oy) - (bx - ox) * (ay - oy)
    cuts = np.searchsorted(of[a], np.arange(len(many) + 1))
    for g in np.unique(of):
        own, n = slice(cuts[g], cuts[g + 1]), len(many[g])
        made[g] = V[start[g] : start[g + 1]], a[own] - start[g], b[own] - start[g], member[own, :n], plus[own, :n], plus_is_left[own], cross[own]
    return made


class Arrangement:
    """The operands' edges cut into pieces that meet only at their ends,
    with each operand's parity on both sides of every piece."""

    def __init__(self, operands: Sequence[Sequence[np.ndarray]], made: tuple | None = None):
        made = _pieces_of_each([operands])[0] if made is None else made
        self.empty = not made
        if made:
            self.verts, self.a, self.b, self.member, self.plus, self.plus_is_left, self.cross = made
            self.minus = self.plus ^ self.member

    def sides(self, keep: Callable[[np.ndarray], np.ndarray]):
        """Result membership on the left and right of every piece."""
        rp, rm = keep(self.plus), keep(self.minus)
        left = np.where(self.plus_is_left, rp, rm)
        right = np.where(self.plus_is_left, rm, rp)
        return left, right

    def area(self, keep: Callable[[np.ndarray], np.ndarray]) -> float:
        if self.empty:
            return 0.0
        left, right = self.sides(keep)
        return float(0.5 * np.dot(left.astype(np.float64) - right.astype(np.float64), self.cross))

    def areas(self, keep_many: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Areas of several results at once; ``keep_many`` maps (n, k) parities to (n, j)."""
        if self.empty:
            return np.zeros(0)
        rp, rm = keep_many(self.plus), keep_many(self.minus)
        pl = self.plus_is_left[:, None]
        left = np.where(pl, rp, rm).astype(np.float64)
        right = np.where(pl, rm, rp).astype(np.float64)
        return 0.5 * ((left - right).T @ self.cross)

    def shape(self, keep: Callable[[np.ndarray], np.ndarray]) -> Shape:
        if self.empty:
            return []
        left, right = self.sides(keep)
        sel = left != right
        fr = np.where(left[sel], self.a[sel], self.b[sel])
        to = np.where(left[sel], self.b[sel], self.a[sel])
        return assemble(self.verts, fr, to)


def arrangements(many: Sequence[Sequence[Sequence[np.ndarray]]]) -> Iterator[Arrangement]:
    """The :class:`Arrangement` of each list of operands. Most have few points, so the array work is done for many at once."""
    points = np.cumsum([sum(len(r) for rings in operands for r in rings) for operands in many])
    for step in np.split(np.arange(len(many)), np.flatnonzero(np.diff(points // POINTS_AT_ONCE)) + 1) if len(many) else ():
        for i, made in zip(step, _pieces_of_each([many[i] for i in step])):
            yield Arrangement(many[i], made)


# --- stitching ------------------------------------------------------------------------


def _next_edges(V, fr, to):
    n = len(fr)
    nxt = np.full(n, -1, dtype=np.int64)
    order = np.argsort(fr, kind="stable")
    sfr = fr[order]
    starts = np.searchsorted(sfr, to, side="left")
    ends = np.searchsorted(sfr, to, side="right")
    deg = ends - starts
    one = deg == 1
    nxt[one] = order[starts[one]]
    multi = np.nonzero(deg > 1)[0]
    if len(multi):
        taken = set()
        # group incoming edges by vertex so choices at one vertex stay consistent
        for e in multi[np.argsort(to[multi], kind="stable")]:
            v = to[e]
            rx, ry = V[fr[e], 0] - V[v, 0], V[fr[e], 1] - V[v, 1]
            cands = order[starts[e] : ends[e]]
            ox, oy = V[to[cands], 0] - V[v, 0], V[to[cands], 1] - V[v, 1]
            ccw = np.arctan2(rx * oy - ry * ox, rx * ox + ry * oy)
            cw = np.mod(-ccw, 2 * np.pi)
            cw[cw == 0] = 2 * np.pi
            for c in cands[np.argsort(cw, kind="stable")]:
                if c not in taken:
                    nxt[e] = c
                    taken.add(c)
                    break
    return nxt


def assemble(V: np.ndarray, fr: np.ndarray, to: np.ndarray) -> Shape:
    """Directed boundary pieces (region on their left) to polygons with holes."""
    if len(fr) == 0:
        return []
    nxt = _next_edges(V, fr, to)
    seen = np.zeros(len(fr), dtype=bool)
    rings = []
    for s in range(len(fr)):
        if seen[s]:
            continue
        cyc = []
        e = s
        while e >= 0 and not seen[e]:
            seen[e] = True
            cyc.append(e)
            e = nxt[e]
        if e != s or len(cyc) < 3:
            continue
        for idx in _simple_cycles(fr[np.asarray(cyc)]):
            if len(idx) >= 3:
                rings.append(np.vstack([V[idx], V[idx[:1]]]))
    return nest_rings(rings)


def stitched(ring: np.ndarray) -> np.ndarray:
    """A simple closed ring as :func:`assemble` gives it: same direction and same first point."""
    points = (ring[:-1] if ring_signed_area(ring) > 0 else ring[:0:-1]) + 0.0
    low = np.lexsort((points[:, 1], points[:, 0]))[0]
    after, before = points[(low + 1) % len(points)], points[low - 1]
    points = np.roll(points, -(low if tuple(after) < tuple(before) else low - 1), axis=0)
    return np.vstack([points, points[:1]])


def _simple_cycles(idx: np.ndarray) -> list[np.ndarray]:
    """Cut a closed vertex sequence wherever it revisits a vertex, so every
    returned cycle is simple (a ring touching itself becomes two rings)."""
    if len(np.unique(idx)) == len(idx):
        return [idx]
    out, path, where = [], [], {}
    for v in list(idx) + [idx[0]]:
        if v in where:
            start = where[v]
            loop = path[start:]
            if len(loop) >= 1:
                out.append(np.asarray(loop))
            for u in loop[1:]:
                where.pop(u, None)
            path = path[: start + 1]
        else:
            where[v] = len(path)
            path.append(v)
    return [c for c in out if len(c) >= 3]


NEST_POINTS = 4000  # located in a ring at once, which bounds the memory


def _inside_ring(px: np.ndarray, py: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Whether each point lies in a closed ring."""
    a, b = ring[:-1], ring[1:]
    if len(px) * len(a) < PAIRS_AT_ONCE // 10:
        (x0, y0), (x1, y1), qy = a.T, b.T, py[:, None]
        rise = np.where(y1 == y0, 1.0, y1 - y0)
        hit = ((y0 <= qy) != (y1 <= qy)) & (x0 + (qy - y0) * (x1 - x0) / rise > px[:, None])
        return hit.sum(axis=1) % 2 == 1
    one = np.ones(len(a), dtype=np.int64)
    return _crossed(px, py, np.zeros(len(px), np.int64), np.full(len(px), -1), *a.T, *b.T, 0 * one, one) == 1


def nest_rings(rings: list[np.ndarray]) -> Shape:
    """Counter-clockwise rings become shells, clockwise ones holes of the smallest shell around them."""
    shells, holes = [], []
    for r in rings:
        a = ring_signed_area(r)
        if a > 0:
            shells.append((a, r))
        elif a < 0:
            holes.append(r)
    polys = [[r] for _, r in shells]
    if not holes or not shells:
        return polys
    # a point of each hole, from left to right, so that a shell only looks at those beside it
    at = np.array([(h[0] + h[1]) / 2 for h in holes])
    order = np.argsort(at[:, 0], kind="stable")
    px, py = at[order].T
    owner = np.full(len(holes), -1)
    for i in np.argsort([a for a, _ in shells], kind="stable"):
        r = shells[i][1]
        low, high = r.min(axis=0), r.max(axis=0)
        near = np.arange(np.searchsorted(px, low[0], "left"), np.searchsorted(px, high[0], "right"))
        near = near[(owner[near] < 0) & (py[near] >= low[1]) & (py[near] <= high[1])]
        for part in np.array_split(near, len(near) // NEST_POINTS + 1) if len(near) else ():
            owner[part[_inside_ring(px[part], py[part], r)]] = i
    for h, i in sorted(zip(order, owner)):
        if i >= 0:
            polys[i].append(holes[h])
    return polys


# --- operations -------------------------------------------------------------------------


def region(shape: Shape) -> Shape:
    """The even-odd region of a shape as valid polygons (the repair operation)."""
    return Arrangement([shape_rings(shape)]).shape(lambda p: p[:, 0])


def regions(shapes: Sequence[Shape]) -> list[Shape]:
    """:func:`region` of every shape."""
    return [arr.shape(lambda p: p[:, 0]) for arr in arrangements([[shape_rings(shape)] for shape in shapes])]


def region_area(shape: Shape) -> float:
    return Arrangement([shape_rings(shape)]).area(lambda p: p[:, 0])


def difference(shape: Shape, others: Sequence[Shape]) -> tuple[Shape, float]:
    """``shape`` minus the union of ``others``, and its area."""
    arr = Arrangement([shape_rings(shape)] + [shape_rings(o) for o in others])

    def keep(p):
        return p[:, 0] & ~p[:, 1:].any(axis=1) if p.shape[1] > 1 else p[:, 0]

    return arr.shape(keep), arr.area(keep)


UNION_CHUNK = 32  # shapes merged per overlay step


def union(shapes: Sequence[Shape]) -> Shape:
    """Union of many shapes, folded a bounded number at a time (union is associative),
    so memory does not grow with the number of shapes."""
    shapes = [s for s in shapes if s]
    merged: Shape = []
    for start in range(0, len(shapes), UNION_CHUNK):
        batch = ([merged] if merged else []) + list(shapes[start : start + UNION_CHUNK])
        arr = Arrangement([shape_rings(s) for s in batch])
        merged = [] if arr.empty else arr.shape(lambda p: p.any(axis=1))
    return merged


def intersection_areas(shape: Shape, others: Sequence[Shape]) -> np.ndarray:
    """Area of ``shape`` intersected with each of ``others``."""
    if not others:
        return np.zeros(0)
    arr = Arrangement([shape_rings(shape)] + [shape_rings(o) for o in others])
    if arr.empty:
        return np.zeros(len(others))
    return arr.areas(lambda p: p[:, :1] & p[:, 1:])


def intersection(shape: Shape, other: Shape) -> tuple[Shape, float]:
    arr = Arrangement([shape_rings(shape), shape_rings(other)])

    def keep(p):
        return p[:, 0] & p[:, 1]

    return arr.shape(keep), arr.area(keep)


# --- clipping to a box ----------------------------------------------------------------

MOST_BOXES = 100  # compared with each other; a region of more boxes is overlaid like any other


def clip_ring_to_box(ring: np.ndarray, xmin: float, ymin: float, xmax: float, ymax: float) -> np.ndarray:
    """Sutherland-Hodgman clip of a ring to a box.

    The result's even-odd region inside the box equals the ring's; it may carry
    zero-width runs along the box edges, which cancel under the even-odd rule.
    """
    pts = close_ring(ring)[:-1]
    for axis, value, keep_ge in ((0, xmin, True), (0, xmax, False), (1, ymin, True), (1, ymax, False)):
        cin = pts[:, axis] >= value if keep_ge else pts[:, axis] <= value
        if cin.all():
            continue
        before = np.arange(-1, len(pts) - 1)
        prev = pts[before]
        crossing = cin != cin[before]
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (value - prev[:, axis]) / (pts[:, axis] - prev[:, axis])
            inter = prev + t[:, None] * (pts - prev)
        inter[:, axis] = value
        both = np.empty((2 * len(pts), 2))
        both[0::2] = inter
        both[1::2] = pts
        mask = np.empty(2 * len(pts), dtype=bool)
        mask[0::2] = crossing
        mask[1::2] = cin
        pts = both[mask]
    if len(pts) < 3:
        return np.zeros((0, 2))
    return np.vstack([pts, pts[:1]])


def clip_shape_to_box(shape: Shape, box) -> list[np.ndarray]:
    """Rings of a shape clipped to a box (flat list; region by the even-odd rule)."""
    xmin, ymin, xmax, ymax = box
    out = []
    for r in shape_rings(shape):
        if len(r) < 3:
            continue
        if r[:, 0].min() >= xmin and r[:, 0].max() <= xmax and r[:, 1].min() >= ymin and r[:, 1].max() <= ymax:
            out.append(close_ring(r))
            continue
        if r[:, 0].max() < xmin or r[:, 0].min() > xmax or r[:, 1].max() < ymin or r[:, 1].min() > ymax:
            continue
        c = clip_ring_to_box(r, xmin, ymin, xmax, ymax)
        if len(c):
            out.append(c)
    return out


def clip_shapes_to_boxes(shapes: Sequence[Shape], boxes: np.ndarray) -> list[list[np.ndarray]]:
    """:func:`clip_shape_to_box` of every shape with its own box, all at once."""
    out: list[list[np.ndarray]] = [[] for _ in shapes]
    found = [(s, close_ring(r)) for s, shape in enumerate(shapes) for r in shape_rings(shape) if len(r) >= 3]
    if not found:
        return out
    owner, rings = zip(*found)
    box = np.asarray(boxes, dtype=np.float64)[list(owner)]
    size = np.array([len(r) for r in rings])
    points = np.concatenate(rings)
    low, high = (f.reduceat(points, np.cumsum(size) - size) for f in (np.minimum, np.maximum))
    inside = ((low >= box[:, :2]) & (high <= box[:, 2:])).all(axis=1)
    across = ~inside & ((high >= box[:, :2]) & (low <= box[:, 2:])).all(axis=1)
    of = np.repeat(np.arange(len(rings)), size)
    last = np.zeros(len(points), dtype=bool)
    last[np.cumsum(size) - 1] = True
    pts, of = points[across[of] & ~last], of[across[of] & ~last]
    for axis, side in ((0, 0), (0, 2), (1, 1), (1, 3)):
        value = box[of, side]
        cin = pts[:, axis] >= value if side < 2 else pts[:, axis] <= value
        first = np.flatnonzero(np.diff(of, prepend=-1))
        before = np.arange(-1, len(pts) - 1)
        before[first] = np.append(first[1:], len(pts))[: len(first)] - 1
        crossing = np.flatnonzero(cin != cin[before])
        prev, here = pts[before[crossing]], pts[crossing]
        t = (value[crossing] - prev[:, axis]) / (here[:, axis] - prev[:, axis])
        both, mask = np.repeat(pts, 2, axis=0), np.zeros(2 * len(pts), dtype=bool)
        both[2 * crossing] = prev + t[:, None] * (here - prev)
        both[2 * crossing, axis] = value[crossing]
        mask[2 * crossing], mask[1::2] = True, cin
        pts, of = both[mask], np.repeat(of, 2)[mask]
    cuts = np.searchsorted(of, np.arange(len(rings) + 1))
    for i, s in enumerate(owner):
        if inside[i]:
            out[s].append(rings[i])
        elif cuts[i + 1] - cuts[i] >= 3:
            ring = pts[cuts[i] : cuts[i + 1]]
            out[s].append(np.vstack([ring, ring[:1]]))
    return out


def _boxes_filled(rings: Sequence[np.ndarray]) -> np.ndarray | None:
    """Boxes of rings that each run once along the border of their box, if they all do and no two boxes overlap."""
    boxes = []
    for r in rings:
        low, high = r.min(axis=0), r.max(axis=0)
        on_border = (r[1:] == r[:-1]) & ((r[1:] == low) | (r[1:] == high))
        if not on_border.any(axis=1).all() or not 0.5 < abs(ring_signed_area(r)) / max(np.prod(high - low), 1e-300) < 1.5:
            return None
        boxes.append([*low, *high])
    b = np.array(boxes).reshape(-1, 4)
    if len(b) > 1:
        first, second = np.triu_indices(len(b), 1)
        if (np.maximum(b[first, :2], b[second, :2]) < np.minimum(b[first, 2:], b[second, 2:])).all(axis=1).any():
            return None
    return b


def area_in_boxes(shape: Shape, rings: Sequence[np.ndarray]) -> float | None:
    """Area of a valid shape within a region made of boxes side by side; None if the region is not.

    Shells run counter-clockwise and holes clockwise. A shape inside a bigger one that was cut at
    grid cells meets only whole cells, which needs no overlay.
    """
    boxes = _boxes_filled(rings) if len(rings) <= MOST_BOXES else None
    if boxes is None:
        return None
    return float(sum(ring_signed_area(r) for box in boxes for r in clip_shape_to_box(shape, box)))


def padded_box(bounds, pad: float = 1e-6):
    xmin, ymin, xmax, ymax = bounds
    span = max(xmax - xmin, ymax - ymin, 1.0)
    p = pad * span
    return xmin - p, ymin - p, xmax + p, ymax + p
