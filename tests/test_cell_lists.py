"""Near targets by cell, against brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from plotwise.operators import cell_lists as C
from plotwise.plans.workload import Workload
from tests.test_proximity import clustered_points


def edge_distance(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    length = dx * dx + dy * dy
    t = 0 if length == 0 else max(0, min(1, ((px - ax) * dx + (py - ay) * dy) / length))
    return math.hypot(px - ax - t * dx, py - ay - t * dy)


@pytest.fixture(scope="module")
def homes(spark):
    points = clustered_points(600, 1) + [(9000, 4.0e7, -3.0e7)]  # one coordinate far off
    return points, spark.createDataFrame(points, "id long, x double, y double")


@pytest.mark.parametrize("most", [1, 60, 50_000])
def test_nearest_and_counts_match_brute_force(spark, homes, most):
    points, frame = homes
    targets = [(x, y) for _, x, y in clustered_points(300, 2)]
    layer = spark.createDataFrame(targets, "x double, y double")
    grid = C.occupied(frame, most)
    near = C.lists(grid, layer, k=5).join(frame).select("id", C.nearest_distances(5).alias("d"))
    count = C.lists(grid, layer, radius=500.0).join(frame).select("id", C.count_within(500.0).alias("n"))
    got = {r["id"]: (r["d"], r["n"]) for r in near.join(count, "id").collect()}
    assert len(got) == len(points)
    for i, x, y in points:
        d = sorted(math.hypot(x - a, y - b) for a, b in targets)
        assert got[i][0] == pytest.approx(d[:5], rel=1e-12)
        assert got[i][1] == sum(v < 500 for v in d)


def test_nearest_edge_matches_brute_force(spark, homes):
    points, frame = homes
    draw = random.Random(3)
    edges = [(a := draw.random() * 9000, b := draw.random() * 9000, a + draw.gauss(0, 300), b + draw.gauss(0, 300)) for _ in range(400)]
    edges += [(50.0, 60.0, 50.0, 60.0)]
    found = C.lists(C.occupied(frame), spark.createDataFrame(edges, "ax double, ay double, bx double, by double"), k=1)
    for r in found.join(frame).select("id", "x", "y", C.nearest_edge().alias("d")).collect():
        assert r["d"] == pytest.approx(min(edge_distance(r["x"], r["y"], *e) for e in edges), rel=1e-9)


def test_a_far_point_leaves_the_other_lists_short(spark, homes):
    points, frame = homes
    layer = spark.createDataFrame([(x, y) for _, x, y in clustered_points(3000, 7) if x > 600], "x double, y double")
    near = C.lists(C.occupied(frame), layer, k=5).join(frame.where("id < 9000"))
    assert near.agg(F.max(F.size("near"))).first()[0] < 60


def test_few_targets_no_targets_and_no_points(spark, homes):
    _, frame = homes
    layer = spark.createDataFrame([(1.0, 2.0), (3.0, 4.0)], "x double, y double")
    grid = C.occupied(frame)
    assert C.lists(grid, layer, k=5).join(frame).where(F.size(C.nearest_distances(5)) != 2).count() == 0
    none = C.lists(grid, layer.limit(0), k=1).join(frame)
    assert none.where(F.size(C.nearest_distances(1)) != 0).count() == 0
    means = C.mean_distances(C.nearest_distances(1), [1], "nn")
    assert none.where(means["nn1"].isNotNull()).count() == 0
    assert C.lists(C.occupied(frame.limit(0)), layer, k=1).join(frame.limit(0)).count() == 0


def test_layers_too_dense_to_broadcast_get_smaller_cells(spark, homes, monkeypatch):
    points, frame = homes
    targets = [(x, y) for _, x, y in clustered_points(300, 5)]
    monkeypatch.setattr(C, "MAX_BROADCAST", 10)
    w = Workload(spark, "no folder is read")
    w.store = {"home_points": frame}
    found = w.near("shops", lambda: spark.createDataFrame(targets, "x double, y double"), radius=500.0)
    assert not found.small and found.grid.size * 3 < C.occupied(frame).size
    got = {r["id"]: r["n"] for r in found.join(frame).select("id", C.count_within(500.0).alias("n")).collect()}
    assert got == {i: sum(math.hypot(x - a, y - b) < 500 for a, b in targets) for i, x, y in points}


@pytest.mark.parametrize("slots", [2, 8, 200])
def test_short_and_long_lists_are_measured_alike(spark, homes, monkeypatch, slots):
    monkeypatch.setattr(C, "SLOTS", slots)
    points, frame = homes
    targets = [(x, y) for _, x, y in clustered_points(150, 5)]
    grid, layer = C.occupied(frame, 60), spark.createDataFrame(targets, "x double, y double")
    edges = spark.createDataFrame([(x, y, x + 40, y - 9) for x, y in targets], "ax double, ay double, bx double, by double")
    rows = C.lists(grid, layer, k=3).join(frame).withColumn("d", C.nearest_distances(3)).drop("near", "inside")
    rows = C.lists(grid, layer, radius=400.0).join(rows).withColumn("n", C.count_within(400.0)).drop("near", "inside")
    got = C.lists(grid, edges, k=1).join(rows).select("x", "y", "d", "n", C.nearest_edge().alias("e")).collect()
    assert len(got) == len(points)
    for x, y, d, n, e in got:
        far = sorted(math.hypot(x - a, y - b) for a, b in targets)
        assert d == pytest.approx(far[:3], rel=1e-12) and n == sum(v < 400 for v in far)
        assert e == pytest.approx(min(edge_distance(x, y, a, b, a + 40, b - 9) for a, b in targets), rel=1e-9)
