import json
import os

from plotwise.sources import geojson, kml

# A small KML document made up for the test: one polygon with tuples on
# indented lines and a CDATA description, one multi-geometry of two polygons
# with tuples on one line and no description.
KML_TEXT = """<?xml version="1.0" encoding="UTF-8"?>
<kml xmlns="http://www.opengis.net/kml/2.2">
<Document>
  <Placemark>
    <name>North Side</name>
    <description><![CDATA[<b>North Side</b><br>area 1]]></description>
    <styleUrl>#poly-1</styleUrl>
    <Polygon><outerBoundaryIs><LinearRing><coordinates>
            -105.1,40.0,0
            -105.0,40.0,0
            -105.0,40.1,0
            -105.1,40.0,0
    </coordinates></LinearRing></outerBoundaryIs></Polygon>
  </Placemark>
  <Placemark>
    <name>Two Parts</name>
    <styleUrl>#poly-2</styleUrl>
    <MultiGeometry>
      <Polygon><outerBoundaryIs><LinearRing><coordinates>-105.3,40.0,0 -105.2,40.0,0 -105.2,40.1,0 -105.3,40.0,0</coordinates></LinearRing></outerBoundaryIs></Polygon>
      <Polygon><outerBoundaryIs><LinearRing><coordinates>-105.5,40.0,0 -105.4,40.0,0 -105.4,40.1,0 -105.5,40.0,0</coordinates></LinearRing></outerBoundaryIs></Polygon>
    </MultiGeometry>
  </Placemark>
</Document>
</kml>
"""


def test_kml_file_round_trip(spark, out_dir):
    path = os.path.join(out_dir, "hoods.kml")
    with open(path, "w") as f:
        f.write(KML_TEXT)
    raw = kml.read_placemarks(spark, path)
    rows = {r["name"]: r for r in kml.placemark_polygons(raw).collect()}
    north = rows["North Side"]
    assert north["description"] == "<b>North Side</b><br>area 1"
    assert north["n_parts"] == 1
    assert [(p["x"], p["y"]) for p in north["geometry"][0][0]] == [(-105.1, 40.0), (-105.0, 40.0), (-105.0, 40.1), (-105.1, 40.0)]
    two = rows["Two Parts"]
    assert two["description"] is None and two["n_parts"] == 2
    assert two["geometry"][1][0][0]["x"] == -105.5


def _feature(oid, geom, group="Open Space"):
    return {"type": "Feature", "properties": {"OBJECTID": oid, "PARK_NAME": f"P{oid}", "PARK_GROUP": group, "ACRES": None},
            "geometry": geom}


def test_geojson_files_both_layouts(spark, out_dir):
    poly = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}
    multi = {"type": "MultiPolygon", "coordinates": [[[[0, 0], [2, 0], [2, 2], [0, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}
    coll = {"type": "FeatureCollection", "features": [_feature(1, poly), _feature(2, multi, None)]}
    d = os.path.join(out_dir, "parks")
    os.makedirs(d)
    with open(os.path.join(d, "a.geojson"), "w") as f:
        json.dump(coll, f, indent=2)
    with open(os.path.join(d, "b.geojson"), "w") as f:
        f.write(json.dumps(_feature(3, None)) + "\n" + json.dumps(_feature(4, poly)) + "\n")
    rows = {r["objectid"]: r for r in geojson.read_feature_collection(spark, d).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert len(rows[1]["geometry"]) == 1 and rows[1]["geometry"][0][0][1]["x"] == 1.0
    assert len(rows[2]["geometry"]) == 2 and rows[2]["park_group"] is None
    assert rows[3]["geometry"] is None and rows[4]["acres"] is None


def test_feature_collections_in_any_layout(spark, tmp_path):
    """One document, indented, one feature a line, and lines without a collection give the same rows."""
    shape = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}
    features = [{"type": "Feature", "properties": {"OBJECTID": i, "PARK_NAME": f"P{i}"}, "geometry": shape} for i in range(4)]
    whole = {"type": "FeatureCollection", "features": features}
    by_line = '{"type": "FeatureCollection", "features": [\n' + ",\n".join(map(json.dumps, features)) + "\n]}\n"
    layouts = [json.dumps(whole), json.dumps(whole, indent=2), by_line, "\n".join(map(json.dumps, features))]
    for i, text in enumerate(layouts):
        (tmp_path / f"{i}.geojson").write_text(text)
        rows = geojson.read_feature_collection(spark, str(tmp_path / f"{i}.geojson")).orderBy("objectid").collect()
        assert [(r["objectid"], r["park_name"], len(r["geometry"][0][0])) for r in rows] == [(i, f"P{i}", 4) for i in range(4)]
