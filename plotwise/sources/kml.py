"""KML placemarks to neighbourhood multipolygons.

A placemark's polygons arrive as coordinate texts: ``lon,lat,alt`` tuples
separated by white space (single spaces or indented new lines).  Each text
becomes one part with one ring; the altitude is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plotwise.functions import crs


def coordinates_ring(text: Column) -> Column:
    """``array<struct<x, y>>`` from one KML coordinate text."""
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    tuples = F.filter(F.split(stripped, r"\s+"), lambda t: F.length(t) > 0)
    return F.transform(
        tuples,
        lambda t: F.struct(
            F.split(t, ",")[0].cast("double").alias("x"),
            F.split(t, ",")[1].cast("double").alias("y"),
        ),
    )


def strip_cdata(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)^\s*<!\[CDATA\[(.*)\]\]>\s*$", "$1")


def placemark_polygons(placemarks: DataFrame) -> DataFrame:
    """(name, description, n_parts, geometry) from (name, description, polygons)."""
    rows = placemarks.select(
        "name",
        strip_cdata(F.col("description")).alias("description"),
        F.size("polygons").cast("int").alias("n_parts"),
        F.transform("polygons", lambda txt: F.array(coordinates_ring(txt))).alias("geometry"),
    )
    return crs.assign(rows, crs.DEGREES, "geometry")


_PLACEMARK = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("styleUrl", T.StringType()),
        T.StructField("Polygon", T.ArrayType(T.StructType([
            T.StructField("outerBoundaryIs", T.StructType([
                T.StructField("LinearRing", T.StructType([T.StructField("coordinates", T.StringType())]))
            ]))
        ]))),
        T.StructField("MultiGeometry", T.StructType([
            T.StructField("Polygon", T.ArrayType(T.StructType([
                T.StructField("outerBoundaryIs", T.StructType([
                    T.StructField("LinearRing", T.StructType([T.StructField("coordinates", T.StringType())]))
                ]))
            ])))
        ])),
    ]
)


def read_placemarks(spark: SparkSession, path: str) -> DataFrame:
    """Read KML files with Spark's XML source: (name, description, style_url, polygons)."""
    raw = spark.read.format("xml").option("rowTag", "Placemark").schema(_PLACEMARK).load(path)

    def rings(polys: Column) -> Column:
        return F.transform(polys, lambda p: p["outerBoundaryIs"]["LinearRing"]["coordinates"])

    polygons = F.concat(F.coalesce(rings(F.col("Polygon")), F.array()),
                        F.coalesce(rings(F.col("MultiGeometry.Polygon")), F.array()))
    return raw.select("name", "description", F.col("styleUrl").alias("style_url"), polygons.alias("polygons"))
