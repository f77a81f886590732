"""Loading the workload's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotwise.functions import crs

TABLES = (
    "homes",
    "amenities",
    "tract_shapes",
    "tract_estimates",
    "municipalities",
    "open_space_features",
    "special_areas",
    "neighbourhood_placemarks",
)


#: Coordinate columns of the tables and their system.  GeoJSON and KML text is labelled when parsed.
COORDINATES = {
    "homes": (crs.PLANAR, "geometry"),
    "amenities": (crs.DEGREES, "lon", "lat"),
    "tract_shapes": (crs.DEGREES, "geometry"),
    "municipalities": (crs.DEGREES, "geometry"),
    "special_areas": (crs.DEGREES, "geometry"),
}


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table, stored as ``<folder>/<name>.parquet``, with its coordinate system labelled."""
    table = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return crs.assign(table, *COORDINATES[name]) if name in COORDINATES else table


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).homes``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return load(self.spark, self.folder, name)
        raise AttributeError(name)
