import math

from pyspark.sql import functions as F

from plotwise.functions import geometry as geo
from plotwise.functions.projection import HOME_PLANE
from plotwise.operators import layers as L
from plotwise.operators import overlay as O

SQUARE_WITH_HOLE = [[
    [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)],
    [(2.0, 2.0), (4.0, 2.0), (4.0, 4.0), (2.0, 4.0), (2.0, 2.0)],
]]
MP_SCHEMA = "zone_id string, geometry array<array<array<struct<x:double,y:double>>>>"


def reversed_rings(mp):
    return [[list(reversed(r)) for r in part] for part in mp]


def test_area_and_centroid_any_winding(spark):
    df = spark.createDataFrame([("a", SQUARE_WITH_HOLE), ("b", reversed_rings(SQUARE_WITH_HOLE))], MP_SCHEMA)
    rows = L.centroids(df, ["zone_id"]).join(L.area_density(df, None, "zone_id"), "zone_id").collect()
    for r in rows:
        assert math.isclose(r["area_km2"] * 1e6, 96.0)
        assert math.isclose(r["cx"], 61 / 12) and math.isclose(r["cy"], 61 / 12)


def test_within_and_intersects_with_hole(spark):
    zones = spark.createDataFrame([("z", SQUARE_WITH_HOLE)], MP_SCHEMA)
    pts = spark.createDataFrame([(1, 5.0, 5.0), (2, 0.0, 5.0), (3, 3.0, 3.0), (4, 13.0, 14.0), (5, 2.0, 3.0), (6, None, None)],
                                "pid int, x double, y double")
    idx = O.build_index(zones, ["zone_id"], cell_size=3.0)
    w = {r["pid"]: len(r["zones"]) for r in O.match(pts, idx, "within").collect()}
    i = {r["pid"]: len(r["zones"]) for r in O.match(pts, idx, "intersects").collect()}
    assert w == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0}
    assert i == {1: 1, 2: 1, 3: 0, 4: 0, 5: 1, 6: 0}


def test_overlapping_zones_repeat_point(spark):
    def sq(x0):
        return [[[(x0, 0.0), (x0 + 10, 0.0), (x0 + 10, 10.0), (x0, 10.0), (x0, 0.0)]]]

    zones = spark.createDataFrame([("a", sq(0.0)), ("b", sq(5.0)), ("empty", sq(100.0))], MP_SCHEMA)
    pts = spark.createDataFrame([(1, 7.0, 5.0), (2, 2.0, 5.0), (3, 50.0, 50.0)], "pid int, x double, y double")
    idx = O.build_index(zones, ["zone_id"])
    rows = O.explode_matches(O.match(pts, idx, "within"), ["zone_id"]).collect()
    got = sorted((r["pid"], r["zone_id"] or "") for r in rows)
    assert got == [(1, "a"), (1, "b"), (2, "a"), (3, "")]


def test_segment_distance(spark):
    df = spark.createDataFrame([(3.0, 4.0, 0.0, 0.0, 0.0, 0.0), (5.0, 5.0, 0.0, 0.0, 10.0, 0.0), (-3.0, 4.0, 0.0, 0.0, 10.0, 0.0)],
                               "px double, py double, ax double, ay double, bx double, by double")
    d = [r[0] for r in df.select(geo.segment_distance(*[F.col(c) for c in df.columns])).collect()]
    assert d == [5.0, 5.0, 5.0]


def test_projection_origin_and_scale(spark):
    x0, y0 = HOME_PLANE.forward(HOME_PLANE.lon_0, HOME_PLANE.lat_0)
    assert math.isclose(x0, HOME_PLANE.false_easting, abs_tol=1e-6)
    assert math.isclose(y0, HOME_PLANE.false_northing, abs_tol=1e-6)
    df = spark.createDataFrame([(-105.2, 40.0), (-105.2, 40.001)], "lon double, lat double")
    rows = L.project_points(df).collect()
    assert rows[1]["y"] > rows[0]["y"]
    # a small step north compared with the meridian arc length on GRS80
    a, f = 6378137.0, 1 / 298.257222101
    e2 = 2 * f - f * f
    phi = math.radians(40.0005)
    m_radius = a * (1 - e2) / (1 - e2 * math.sin(phi) ** 2) ** 1.5
    arc = m_radius * math.radians(0.001)
    dist = math.hypot(rows[1]["x"] - rows[0]["x"], rows[1]["y"] - rows[0]["y"])
    assert abs(dist / arc - 1) < 1e-3
    px, py = HOME_PLANE.forward(-105.2, 40.0)
    assert math.isclose(rows[0]["x"], px, rel_tol=1e-12) and math.isclose(rows[0]["y"], py, rel_tol=1e-12)


def test_most_cells_of_a_zone_need_no_edges(spark):
    """A ring with a detached square: cells off its boundary carry no edges, and matches are as by distance."""
    turn = [2 * math.pi * i / 400 for i in range(401)]
    circle = lambda r: [(r * math.cos(t), r * math.sin(t)) for t in turn[:-1]] + [(r, 0.0)]
    square = [(200.0, 0.0), (230.0, 0.0), (230.0, 30.0), (200.0, 30.0), (200.0, 0.0)]
    idx = O.build_index(spark.createDataFrame([("ring", [[circle(100.0), circle(50.0)], [square]])], MP_SCHEMA), ["zone_id"])
    free, every = idx.cells.select(F.explode("_zones").alias("z")).agg(
        F.count_if(F.size(F.flatten("z.edges")) == 0), F.count("*")).first()
    assert free > 0.8 * every
    grid = [(x + 0.25, y + 0.5) for x in range(-110, 240, 3) for y in range(-110, 111, 3)]
    pts = spark.createDataFrame([*grid, (200.0, 10.0), (215.0, 30.0)], "x double, y double")
    for predicate, edge in (("within", 0), ("intersects", 1)):
        for r in O.match(pts, idx, predicate).collect():
            d = math.hypot(r["x"], r["y"])
            if min(abs(d - 50), abs(d - 100)) > 0.01:
                inside = 50 < d < 100 or 200 < r["x"] < 230 and 0 < r["y"] < 30
                on = (r["x"], r["y"]) in ((200.0, 10.0), (215.0, 30.0))
                assert len(r["zones"]) == (edge if on else inside), r
