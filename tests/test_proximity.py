import math
import random

import pytest

from plotwise.operators import proximity as P


def brute_knn(q, t, k, exclude_self=False):
    out = {}
    for qi, qx, qy in q:
        ds = sorted((math.hypot(qx - tx, qy - ty), ti) for ti, tx, ty in t if not (exclude_self and ti == qi))
        out[qi] = ds[:k]
    return out


def clustered_points(n, seed):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        if i % 3 == 0:   # a dense district
            pts.append((i, 500 + rnd.random() * 20, 500 + rnd.random() * 20))
        elif i % 7 == 0:  # repeated exact locations
            pts.append((i, 100.0, 900.0))
        else:
            pts.append((i, rnd.random() * 10000, rnd.random() * 8000))
    return pts


@pytest.mark.parametrize("in_tasks", [1000, 0])
def test_knn_matches_brute_force(spark, in_tasks):
    q = clustered_points(400, 1)
    t = [(1000 + i, x, y) for i, x, y in clustered_points(150, 2)]
    qdf = spark.createDataFrame(q, "qid long, x double, y double")
    tdf = spark.createDataFrame(t, "tid long, x double, y double")
    got = {}
    for r in P.nearest(qdf, tdf, 5, "qid", "tid", in_tasks=in_tasks).collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["dist"], r["tid"]))
    want = brute_knn(q, t, 5)
    assert set(got) == set(want)
    for qi, rows in got.items():
        rows.sort()
        assert [rk for rk, _, _ in rows] == list(range(1, 6))
        assert [(round(d, 9), ti) for _, d, ti in rows] == [(round(d, 9), ti) for d, ti in want[qi]]


@pytest.mark.parametrize("in_tasks", [1000, 0])
def test_knn_graph_excludes_self_and_keeps_colocated(spark, in_tasks):
    pts = clustered_points(300, 5) + [(9001, 100.0, 900.0), (9002, 100.0, 900.0)]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    got = {}
    for r in P.nearest(df, df, 5, "id", "id", exclude_self=True, names=("src", "dst"), in_tasks=in_tasks).collect():
        got.setdefault(r[0], []).append((r["rank"], r["dist"], r[1]))
    want = brute_knn(pts, pts, 5, exclude_self=True)
    for qi, rows in got.items():
        rows.sort()
        assert qi not in [ti for _, _, ti in rows]
        assert [(round(d, 9), ti) for _, d, ti in rows] == [(round(d, 9), ti) for d, ti in want[qi]]
    assert len(got) == len(pts)


def test_nearest_outside_block_wins(spark):
    # Home (0,0); a target just beyond the first ring of cells and a farther one inside it.
    q = spark.createDataFrame([(1, 0.0, 0.0), (2, 1000.0, 1000.0)], "qid long, x double, y double")
    t = spark.createDataFrame([(10, 3.0, 4.0), (11, 6.0, 8.0), (12, 300.0, 400.0), (13, 1000.0, 1000.0)],
                              "tid long, x double, y double")
    rows = P.knn_mean_distances(q, t, [1, 2, 3, 4, 5], "qid", "tid", "nn").collect()
    r = {x["qid"]: x for x in rows}
    assert math.isclose(r[1]["nn1"], 5.0) and math.isclose(r[1]["nn2"], 7.5)
    assert math.isclose(r[1]["nn3"], 515 / 3)
    assert r[1]["nn5"] is None


def test_radius_count_and_pairs(spark):
    q = clustered_points(200, 9)
    t = [(1000 + i, x, y) for i, x, y in clustered_points(120, 4)]
    qdf = spark.createDataFrame(q, "qid long, x double, y double")
    tdf = spark.createDataFrame(t, "tid long, x double, y double")
    counts = {r[0]: r[1] for r in P.count_within_radius(qdf, tdf, 500.0, "qid", "n").collect()}
    pairs = {(r[0], r[1]) for r in P.within_radius_pairs(qdf, tdf, 500.0, "qid", "tid").collect()}
    for qi, qx, qy in q:
        near = {ti for ti, tx, ty in t if math.hypot(qx - tx, qy - ty) < 500}
        assert counts[qi] == len(near)
        assert {ti for (a, ti) in pairs if a == qi} == near


def test_nearest_edge_distance(spark):
    rnd = random.Random(3)
    segs = [(rnd.random() * 1000, rnd.random() * 1000, rnd.random() * 1000, rnd.random() * 1000) for _ in range(30)]
    segs.append((5000.0, 5000.0, 5000.0, 5000.0))
    q = [(i, rnd.random() * 8000 - 1000, rnd.random() * 8000 - 1000) for i in range(150)]
    edf = spark.createDataFrame(segs, "ax double, ay double, bx double, by double")
    qdf = spark.createDataFrame(q, "qid long, x double, y double")
    got = {r[0]: r[1] for r in P.nearest_edge_distance(qdf, edf, "qid", "d").collect()}

    def seg_d(px, py, ax, ay, bx, by):
        dx, dy = bx - ax, by - ay
        L2 = dx * dx + dy * dy
        t = 0 if L2 == 0 else max(0, min(1, ((px - ax) * dx + (py - ay) * dy) / L2))
        return math.hypot(px - ax - t * dx, py - ay - t * dy)

    for qi, x, y in q:
        assert math.isclose(got[qi], min(seg_d(x, y, *s) for s in segs), rel_tol=1e-9, abs_tol=1e-9)


def test_nearest_edge_distance_long_strips_and_far_points(spark):
    rnd = random.Random(11)
    segs = []
    for strip in range(3):  # wavy strips of many short edges
        y0 = 2000.0 * strip
        pts = [(x * 25.0, y0 + 40.0 * math.sin(x / 7.0) + strip) for x in range(200)]
        segs += [(a[0], a[1], b[0], b[1]) for a, b in zip(pts, pts[1:])]
    q = [(i, rnd.random() * 60000 - 30000, rnd.random() * 60000 - 30000) for i in range(120)]
    q.append((999, segs[10][0], segs[10][1]))  # exactly on a vertex
    edf = spark.createDataFrame(segs, "ax double, ay double, bx double, by double")
    qdf = spark.createDataFrame(q, "qid long, x double, y double")
    got = {r[0]: r[1] for r in P.nearest_edge_distance(qdf, edf, "qid", "d").collect()}

    def seg_d(px, py, ax, ay, bx, by):
        dx, dy = bx - ax, by - ay
        L2 = dx * dx + dy * dy
        t = 0 if L2 == 0 else max(0, min(1, ((px - ax) * dx + (py - ay) * dy) / L2))
        return math.hypot(px - ax - t * dx, py - ay - t * dy)

    assert set(got) == {qi for qi, _, _ in q}
    assert got[999] == 0.0
    for qi, x, y in q:
        assert math.isclose(got[qi], min(seg_d(x, y, *s) for s in segs), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("in_tasks", [1000, 0])
def test_a_far_target_neither_changes_neighbours_nor_widens_the_search(spark, in_tasks):
    points = clustered_points(500, 8) + [(9000, 6.0e8, 2.0e8)]
    df = spark.createDataFrame(points, "id long, x double, y double")
    got = {}
    for r in P.nearest(df, df, 3, "id", "id", exclude_self=True, names=("src", "dst"), in_tasks=in_tasks).collect():
        got.setdefault(r["src"], []).append((r["rank"], r["dst"]))
    want = brute_knn(points, points, 3, exclude_self=True)
    assert {q: [t for _, t in sorted(rows)] for q, rows in got.items()} == {q: [t for _, t in rows] for q, rows in want.items()}
