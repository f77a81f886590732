"""GeoJSON features to typed rows with a multipolygon geometry.

Features are parsed with ``from_json``: the geometry's ``coordinates`` is first
kept as raw JSON text, then parsed with the schema its ``type`` calls for, so
Polygon and MultiPolygon features share one column type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plotwise.functions import crs

_POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(_POINT)))

#: Properties of the open-space layer and their output names and types.
OPEN_SPACE_PROPERTIES = {
    "OBJECTID": ("objectid", T.LongType()),
    "PARK_NAME": ("park_name", T.StringType()),
    "PARK_GROUP": ("park_group", T.StringType()),
    "ACRES": ("acres", T.DoubleType()),
}


def _feature_schema(properties: dict[str, tuple[str, T.DataType]]) -> T.StructType:
    props = T.StructType([T.StructField(k, t) for k, (_, t) in properties.items()])
    geom = T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())])
    return T.StructType(
        [T.StructField("type", T.StringType()), T.StructField("properties", props), T.StructField("geometry", geom)]
    )


def _pairs_to_points(ring: Column) -> Column:
    return F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))


def geometry_from_json(kind: Column, coordinates: Column) -> Column:
    """Multipolygon from a GeoJSON geometry type and its raw coordinates text."""
    poly = F.from_json(coordinates, "array<array<array<double>>>")
    multi = F.from_json(coordinates, "array<array<array<array<double>>>>")
    as_poly = F.array(F.transform(poly, _pairs_to_points))
    as_multi = F.transform(multi, lambda part: F.transform(part, _pairs_to_points))
    return (
        F.when(kind == "Polygon", as_poly)
        .when(kind == "MultiPolygon", as_multi)
        .otherwise(F.lit(None).cast(MULTIPOLYGON))
    )


def parse_features(df: DataFrame, column: str = "feature",
                   properties: dict[str, tuple[str, T.DataType]] | None = None) -> DataFrame:
    """One row per distinct feature text, with typed properties and geometry."""
    properties = properties or OPEN_SPACE_PROPERTIES
    parsed = df.select(column).distinct().select(F.from_json(column, _feature_schema(properties)).alias("f"))
    rows = parsed.select(
        *[F.col("f.properties")[k].alias(name) for k, (name, _) in properties.items()],
        geometry_from_json(F.col("f.geometry.type"), F.col("f.geometry.coordinates")).alias("geometry"),
    )
    return crs.assign(rows, crs.DEGREES, "geometry")


def read_feature_collection(spark: SparkSession, path: str,
                            properties: dict[str, tuple[str, T.DataType]] | None = None) -> DataFrame:
    """Read GeoJSON files: either FeatureCollection documents or one Feature per line.

    The layout is decided per file.  Files whose features stand on lines of their own,
    collections included, are split across tasks; any other collection is one document
    and one task.
    """
    properties = properties or OPEN_SPACE_PROPERTIES
    kind = F.from_json("feature", T.StructType([T.StructField("type", T.StringType())]))["type"]
    lines = spark.read.text(path).select(
        F.regexp_replace(F.trim(F.col("value")), r"\s*,$", "").alias("feature"), F.col("_metadata.file_path").alias("file")
    ).withColumn("kind", kind)
    own_line, collection = F.col("kind").eqNullSafe("Feature"), F.col("feature").rlike(r'"type"\s*:\s*"FeatureCollection"')
    layout = lines.groupBy("file").agg(
        F.max(collection & ~own_line).alias("collection"),
        F.sum(F.when(~own_line, F.regexp_count("feature", F.lit(r'"type"\s*:\s*"Feature"'))).otherwise(0)).alias("inside"),
    )
    collections = [r["file"] for r in layout.where("collection and inside > 0").select("file").collect()]
    features = lines.filter((F.col("kind") == "Feature") & ~F.col("file").isin(collections)).select("feature")
    if collections:
        doc = F.from_json("value", T.StructType([T.StructField("features", T.ArrayType(T.StringType()))]))
        whole = spark.read.text(collections, wholetext=True)
        features = features.unionByName(whole.select(F.explode(doc["features"]).alias("feature")))
    return parse_features(features, "feature", properties)
