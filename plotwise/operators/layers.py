"""Map layers: projection into the homes' plane, areas, centroids, amenities.

All polygon layers of the workload are small and fixed in size; they are
prepared once per job (projected, turned into edge arrays) and joined against
the large homes table without shuffling it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotwise.functions import crs
from plotwise.functions import geometry as geo
from plotwise.functions.projection import HOME_PLANE, LambertConic


def project_points(df: DataFrame, lon: str = "lon", lat: str = "lat", plane: LambertConic = HOME_PLANE) -> DataFrame:
    """Add projected ``x``/``y`` (metres); null when lon or lat is null."""
    x, y = plane.xy(F.col(lon), F.col(lat))
    ok = F.col(lon).isNotNull() & F.col(lat).isNotNull()
    crs.require_unprojected(df, lon, lat)
    return crs.assign(df.withColumns({"x": F.when(ok, x), "y": F.when(ok, y)}), crs.PLANAR, "x", "y")


def project_polygons(df: DataFrame, column: str = "geometry", plane: LambertConic = HOME_PLANE) -> DataFrame:
    """Project every vertex of a multipolygon column in place."""
    crs.require_unprojected(df, column)
    return crs.assign(df.withColumn(column, plane.multipolygon(F.col(column))), crs.PLANAR, column)


def amenity_points(amenities: DataFrame, layer: str) -> DataFrame:
    """Projected points of one amenity layer with coordinates: (amenity_id, x, y, ...)."""
    pts = amenities.filter((F.col("layer") == layer) & F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return project_points(pts)


def private_schools(schools: DataFrame) -> DataFrame:
    """Schools whose type starts with 'Non-' exactly (case-sensitive, as given)."""
    return schools.filter(F.col("type_").startswith("Non-"))


def area_density(zones: DataFrame, population: DataFrame | None = None, key: str = "geoid") -> DataFrame:
    """Planar area (km^2) of projected zones and, with a population table, density.

    ``zones`` has ``key`` and a projected ``geometry``; ``population`` has
    ``key`` and ``tot_pop``.  Density is null when either value is null or the
    area is 0.
    """
    out = zones.select(key, (geo.area_and_moments(F.col("geometry"))["area"] / 1e6).alias("area_km2"))
    if population is None:
        return out
    out = out.join(population.select(key, "tot_pop"), key, "left")
    return out.withColumn("pop_den", F.when(F.col("area_km2") != 0, F.try_divide(F.col("tot_pop"), F.col("area_km2"))))


def centroids(zones: DataFrame, keep: list[str]) -> DataFrame:
    """Area-weighted centroid (cx, cy) of each projected multipolygon."""
    m = geo.area_and_moments(F.col("geometry"))
    centres = zones.select(
        *keep,
        F.try_divide(m["mx"], m["area"]).alias("cx"),
        F.try_divide(m["my"], m["area"]).alias("cy"),
    )
    return crs.assign(centres, crs.system_of(zones, "geometry"), "cx", "cy")


def park_points(parks: DataFrame) -> DataFrame:
    """Parks as points: centroids of distinct features with geometry and a park group.

    ``parks`` is the parsed open-space layer (see ``sources.geojson``) in
    degrees; the result is (objectid, park_group, x, y) in metres.
    """
    valid = parks.filter(F.col("geometry").isNotNull() & F.col("park_group").isNotNull())
    c = centroids(project_polygons(valid), ["objectid", "park_group"])
    return c.withColumnsRenamed({"cx": "x", "cy": "y"}).filter(F.col("x").isNotNull())


def segments(zones: DataFrame, key: str) -> DataFrame:
    """Boundary edges of projected polygons: (key, ax, ay, bx, by), holes included."""
    parts = zones.select(key, F.explode(geo.polygon_edges(F.col("geometry"))).alias("part"))
    rings = parts.select(key, F.explode("part").alias("ring"))
    edges = rings.select(key, F.explode("ring").alias("e"))
    edges = edges.select(key, "e.ax", "e.ay", "e.bx", "e.by")
    return crs.assign(edges, crs.system_of(zones, "geometry"), "ax", "ay", "bx", "by")
