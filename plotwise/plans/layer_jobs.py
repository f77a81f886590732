"""Jobs over the map layers: parsing, projection, areas, centroids, overlays
and proximity features of homes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotwise.functions import crs
from plotwise.functions import geometry as geo
from plotwise.operators import density as D
from plotwise.operators import layers as L
from plotwise.operators import overlay as O
from plotwise.operators import proximity as P
from plotwise.operators import ranking as R
from plotwise.session import materialize
from plotwise.plans.workload import Workload
from plotwise.sources import census, geojson, kml


def census_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tract boundary with the nine census estimates of the vintage."""
    w = Workload(spark, folder)
    return census.census_wide(w.tables.tract_estimates, w.tables.tract_shapes)


def read_open_space_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Park and open-space GeoJSON features as typed rows with a multipolygon."""
    return geojson.parse_features(Workload(spark, folder).tables.open_space_features, "feature")


def read_neighbourhood_kml(spark: SparkSession, folder: str) -> DataFrame:
    """KML placemark coordinate texts as neighbourhood multipolygons."""
    return kml.placemark_polygons(Workload(spark, folder).tables.neighbourhood_placemarks)


def project_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Amenity coordinates projected into the homes' metre plane."""
    a = Workload(spark, folder).tables.amenities
    return L.project_points(a).select("amenity_id", "layer", "x", "y")


def zone_area_density(spark: SparkSession, folder: str) -> DataFrame:
    """Planar area (km^2), population and population density of each tract."""
    return Workload(spark, folder).tract_attributes.select("geoid", "area_km2", "tot_pop", "pop_den")


def zone_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Area-weighted centroid (metres) of each open-space feature with a park group."""
    return Workload(spark, folder).parks.select("objectid", "park_group", F.col("x").alias("cx"), F.col("y").alias("cy"))


def density_grid(spark: SparkSession, folder: str, nodes: int = 100, levels: int = 40) -> DataFrame:
    """Kernel density surfaces of park centroids and private schools, as the maps shade them.

    One row per (layer, grid node): the 2-D Gaussian kernel density on a
    ``nodes`` x ``nodes`` grid over the layer's extent in metres, and its band
    among ``levels`` equal-width density levels.
    """
    w = Workload(spark, folder)
    parks = w.parks.select(F.lit("park").alias("layer"), "x", "y")
    private = L.private_schools(w.schools).select(F.lit("private_school").alias("layer"), "x", "y")
    return D.kernel_density_grid(parks.unionByName(private), "layer", nodes, levels)


def layer_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Every map layer with its delivered coordinate system, feature counts and extent in metres.

    Homes count once, at their latest record, and repeated GeoJSON texts once.  The extent
    of a layer without located features is null.
    """
    w = Workload(spark, folder)
    t = w.tables
    box = lambda x, y: F.struct(x.alias("minx"), y.alias("miny"), x.alias("maxx"), y.alias("maxy"))
    amenities = t.amenities
    points = L.project_points(amenities).select("layer", F.when(F.col("x").isNotNull(), box(F.col("x"), F.col("y"))).alias("box"))
    homes = w.homes("x", "y").select(F.lit("homes").alias("layer"), F.when(F.col("x").isNotNull(), box(F.col("x"), F.col("y"))).alias("box"))
    layers = [("homes", crs.system_of(t.homes, "geometry"), homes), ("amenities", crs.system_of(amenities, "lon"), points)]
    polygons = {
        "tract_shapes": t.tract_shapes, "municipalities": t.municipalities, "special_areas": t.special_areas,
        "open_space_features": w.open_space, "neighbourhood_placemarks": kml.placemark_polygons(t.neighbourhood_placemarks),
    }
    for name, table in polygons.items():
        layer = F.col("layer") if "layer" in table.columns else F.lit(name)
        boxes = L.project_polygons(table).select(layer.alias("layer"), F.when(F.col("geometry").isNotNull(), geo.bounding_box(F.col("geometry"))).alias("box"))
        layers.append((name, crs.system_of(table, "geometry"), boxes))
    rows = [
        boxes.groupBy("layer").agg(
            F.count("*").alias("n_features"), F.count("box").alias("n_located"), F.min("box.minx").alias("min_x"),
            F.min("box.miny").alias("min_y"), F.max("box.maxx").alias("max_x"), F.max("box.maxy").alias("max_y"),
        ).select(F.lit(name).alias("table_name"), "layer", F.lit(system).alias("crs"), "n_features", "n_located", "min_x", "min_y", "max_x", "max_y")
        for name, system, boxes in layers
    ]
    return reduce(DataFrame.unionByName, rows)


def join_within(spark: SparkSession, folder: str) -> DataFrame:
    """Each current home with every tract that strictly contains it (null when none)."""
    w = Workload(spark, folder)
    m = O.match(w.homes("x", "y"), w.tract_index, "within", out="_t")
    return O.explode_matches(m.select("musa_id", "_t"), ["geoid"], "_t")


def join_intersects(spark: SparkSession, folder: str) -> DataFrame:
    """Each current home with every town row it lies in or on (null when none)."""
    w = Workload(spark, folder)
    m = O.match(w.homes("x", "y"), w.town_index, "intersects", out="_t")
    return O.explode_matches(m.select("musa_id", "_t"), ["muni_id", "zonedesc"], "_t")


def join_zones_to_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per neighbourhood, its homes (in or on); empty neighbourhoods keep one null row."""
    w = Workload(spark, folder)
    m = O.match(w.points, w.neighbourhood_index, "intersects", out="_n")
    pairs = m.select("musa_id", F.explode(O.distinct_values("_n", "name")).alias("name"))
    pairs = materialize(pairs.select("name", "musa_id"))
    empty = w.neighbourhoods.select("name").join(pairs.select("name").distinct(), "name", "left_anti")
    return pairs.unionByName(empty.withColumn("musa_id", F.lit(None).cast("long")))


def clip_points(spark: SparkSession, folder: str) -> DataFrame:
    """Homes inside or on a town, with the home's price and the town's attributes."""
    w = Workload(spark, folder)
    m = O.match(w.located("price"), w.town_index, "intersects", out="_t")
    return O.explode_matches(m.select("musa_id", "price", "_t"), ["muni_id", "zonedesc"], "_t", keep_unmatched=False)


def indicator_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Ten 0/1 town columns per home (towns in order of first muni_id; strict interior)."""
    w = Workload(spark, folder)
    m = O.match(w.points, w.town_index, "within", out="_t")
    names = F.transform("_t", lambda z: z["zonedesc"])
    cols = [F.array_contains(names, n).cast("int").alias(f"town_{i + 1}") for i, n in enumerate(w.town_names)]
    return m.select("musa_id", *cols)


def tract_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Each current home with its strictly containing tract's estimates and density."""
    w = Workload(spark, folder)
    m = O.match(w.homes("x", "y"), w.tract_index, "within", out="_t")
    pairs = O.explode_matches(m.select("musa_id", "_t"), ["geoid"], "_t")
    t = w.tract_attributes.select("geoid", "tot_pop", "med_inc", "pvty_pop", "white_pop", "pop_den")
    return pairs.join(F.broadcast(t), "geoid", "left").select("musa_id", "geoid", "tot_pop", "med_inc", "pvty_pop",
                                                               "white_pop", "pop_den")


#: Share of white residents above which a tract is labelled majority white.
WHITE_SHARE_CUT = 0.5
#: Median income above which a tract is labelled high income.
INCOME_CUT = 40450.0


def threshold_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Majority-white and high/low-income labels of every tract of the vintage."""
    w = Workload(spark, folder)
    est = w.tables.tract_estimates
    geoids = est.filter(F.col("year") == census.CENSUS_YEAR).select("geoid").distinct()
    t = geoids.join(w.tract_estimates, "geoid", "left")
    share = F.when(F.col("tot_pop") != 0, F.try_divide(F.col("white_pop"), F.col("tot_pop")))
    return t.select(
        "geoid",
        F.when(share > WHITE_SHARE_CUT, "majority_white").when(share <= WHITE_SHARE_CUT, "majority_non_white").alias("race_context"),
        F.when(F.col("med_inc") > INCOME_CUT, "high").when(F.col("med_inc") <= INCOME_CUT, "low").alias("income_context"),
    )


def join_within_radius(spark: SparkSession, folder: str, radius: float = 500.0) -> DataFrame:
    """All (home, park centroid) pairs closer than ``radius`` metres."""
    w = Workload(spark, folder)
    return P.within_radius_pairs(w.points, w.parks.select("objectid", "x", "y"), radius, "musa_id", "objectid")


def count_within_radius(spark: SparkSession, folder: str, radius: float = 500.0) -> DataFrame:
    """Playgrounds (with a property id) within 500 m of each home; 0 when none."""
    w = Workload(spark, folder)
    counted = w.with_count(w.points, "playgrounds", lambda: w.playgrounds.select("x", "y"), radius, "pgcount500m")
    return counted.drop("x", "y")


def park_trailhead_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parks within 500 m and trailheads within 1,000 m of each home; 0 when none."""
    w = Workload(spark, folder)
    parks = w.with_count(w.points, "parks", lambda: w.parks.select("x", "y"), 500.0, "pkcount500m")
    return w.with_count(parks, "trailheads", lambda: w.trailheads.select("x", "y"), 1000.0, "trailhead1000m").drop("x", "y")


def knn_mean_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distance from each home to its 1..5 nearest trailheads."""
    w = Workload(spark, folder)
    trailheads = lambda: w.trailheads.select("amenity_id", "x", "y")
    return w.with_nearest_means(w.points, "trailheads", trailheads, [1, 2, 3, 4, 5], "head_nn").drop("x", "y")


def park_proximity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distance from each home to its 1..3 nearest park centroids."""
    w = Workload(spark, folder)
    parks = lambda: w.parks.select("objectid", "x", "y")
    return w.with_nearest_means(w.points, "parks", parks, [1, 2, 3], "park_nn").drop("x", "y")


#: County whose schools count for the school-distance features (exact spelling).
SCHOOL_COUNTY = "CALDER"


def school_proximity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Distance to the nearest county school and mean distance to 1..3 private ones."""
    w = Workload(spark, folder)
    schools = w.schools.filter(F.col("county") == SCHOOL_COUNTY)
    near = w.with_nearest_means(w.points, "county_schools", lambda: schools.select("amenity_id", "x", "y"), [1], "school_nn")
    private = lambda: L.private_schools(schools).select("amenity_id", "x", "y")
    return w.with_nearest_means(near, "county_private_schools", private, [1, 2, 3], "privatesch_nn").drop("x", "y")


def distance_to_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from each home to the nearest floodplain and landmark polygon, 0 inside."""
    w = Workload(spark, folder)
    flood = w.with_layer_distance(w.points, "floodplain", "flood_dist")
    return w.with_layer_distance(flood, "landmark", "landmark_dist").drop("x", "y")


def paired_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise distance: home i (by musa_id) to private school i mod m (by amenity_id)."""
    w = Workload(spark, folder)
    homes = R.global_rank(w.points, [F.col("musa_id")], "_i")
    schools = L.private_schools(w.schools).select("amenity_id", F.col("x").alias("_sx"), F.col("y").alias("_sy"))
    m = schools.count()
    if m == 0:
        return homes.select("musa_id", F.lit(None).cast("long").alias("amenity_id"), F.lit(None).cast("double").alias("dist"))
    ranked = R.global_rank(schools, [F.col("amenity_id")], "_j").withColumn("_j", F.col("_j") - 1)
    h = homes.withColumn("_j", (F.col("_i") - 1) % m)
    j = h.join(F.broadcast(ranked) if m <= 1_000_000 else ranked, "_j", "left")
    d = F.sqrt((F.col("x") - F.col("_sx")) ** 2 + (F.col("y") - F.col("_sy")) ** 2)
    return j.select("musa_id", "amenity_id", d.alias("dist"))
