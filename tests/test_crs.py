"""Coordinate systems: labels follow layers, and joins by location refuse to mix them."""

import os

import pytest

from plotwise.functions import crs
from plotwise.operators import cell_lists, layers, overlay, proximity
from plotwise.plans import layer_jobs
from plotwise.plans.workload import Workload


@pytest.fixture(scope="module")
def work(spark, data_dir):
    return Workload(spark, os.path.join(data_dir, "sf0.001"))


def test_every_join_by_location_names_both_systems(work):
    homes = work.points
    amenities = work.tables.amenities.where("layer = 'trailhead'").selectExpr("amenity_id", "lon as x", "lat as y")
    tracts = work.tables.tract_shapes
    joins = [
        lambda: overlay.match(homes, overlay.build_index(tracts, ["geoid"])),
        lambda: proximity.within_radius_pairs(homes, amenities, 500.0, "musa_id", "amenity_id"),
        lambda: proximity.count_within_radius(homes, amenities, 500.0, "musa_id", "n"),
        lambda: proximity.nearest(homes, amenities, 1, "musa_id", "amenity_id"),
        lambda: proximity.nearest_edge_distance(homes, layers.segments(tracts, "geoid"), "musa_id", "d"),
        lambda: cell_lists.lists(cell_lists.occupied(homes), amenities, k=1),
    ]
    for join in joins:
        with pytest.raises(ValueError, match="planar and degrees"):
            join()


def test_projecting_changes_the_label_once(work):
    given = work.tables.amenities
    placed = layers.project_points(given)
    assert (crs.system_of(given, "lon"), crs.system_of(placed, "x")) == ("degrees", "planar")
    assert crs.system_of(placed.where("x > 0").select("x").checkpoint(), "x") == "planar"
    tracts = layers.project_polygons(work.tables.tract_shapes)
    with pytest.raises(ValueError, match="planar already"):
        layers.project_polygons(tracts)


def test_overview_lists_all_layers(work, spark):
    rows = {(r["table_name"], r["layer"]): r for r in layer_jobs.layer_overview(spark, work.folder).collect()}
    assert len(rows) == 10
    assert {r["crs"] for k, r in rows.items() if k[0] != "homes"} == {"degrees"} and rows["homes", "homes"]["crs"] == "planar"
    homes = rows["homes", "homes"]
    assert homes["n_features"] == work.tables.homes.select("musa_id").distinct().count()
    assert homes["n_located"] == work.points.count()
    parks = work.tables.open_space_features.distinct()
    assert rows["open_space_features", "open_space_features"]["n_features"] == parks.count()
    for row in rows.values():
        assert row["n_located"] <= row["n_features"]
        assert row["min_x"] < row["max_x"] and abs(row["min_x"] - homes["min_x"]) < 100_000
