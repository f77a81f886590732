"""Per-home feature table: home attributes, tract census values, town
membership and proximity to amenities and hazard layers.

Every feature is found on the home's own row: tract, town and hazard-layer lookups
and the lists of near amenities are broadcast by grid cell, so homes are shuffled
once, to choose their current records.  The finished table is checkpointed and
reused by every job of the session that asks for the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotwise.operators import homes as H
from plotwise.operators import layers as L
from plotwise.operators import overlay as O
from plotwise.plans.workload import Workload

#: Towns with a membership dummy in the baseline model, as d1..d6.
BASELINE_TOWNS = ["Harlow Springs", "Cedar Bluff", "Marrow Creek", "Eastvale", "Fenwick", "Larch Hollow"]

#: Predictors of the baseline price model, in model order.
BASELINE_PREDICTORS = [
    "section_num", "quality_code", "total_finished_sf", "ac", "heating", "nbr_rooms_nobath", "age", "total_bath",
    "med_inc", "pvty_pop", "landmark_dist", "flood_dist", "privat_dist", "head_nn5", "park_nn1", "pgcount500m",
    "d1", "d2", "d3", "d4", "d5", "d6",
]

#: Output columns of the baseline feature table.
BASELINE_COLUMNS = ["musa_id", "price", "to_predict", *BASELINE_PREDICTORS]

_HOME_COLUMNS = ["price", "to_predict", "section_num", "quality_code", "total_finished_sf", "mainfloor_sf", "ac",
                 "heating", "nbr_rooms_nobath", "built_year", "nbr_full_baths", "nbr_three_qtr_baths", "nbr_half_baths"]


def home_core(w: Workload) -> DataFrame:
    """Located current homes with attributes, tract and town lookups."""
    homes = w.located(*_HOME_COLUMNS).withColumns({"age": H.age(), "total_bath": H.total_bath()})
    m = O.match(homes, w.tract_index, "within", out="_tracts")
    m = O.match(m, w.town_index, "within", out="_towns")
    towns = O.distinct_values("_towns", "zonedesc")
    cols = {
        "geoid": O.smallest_match("_tracts")["geoid"],
        "towns": towns,
    }
    m = m.withColumns(cols).drop("_tracts", "_towns")
    tract = w.tract_attributes.select("geoid", "tot_pop", "med_inc", "pvty_pop", "white_pop", "pop_den")
    return m.join(F.broadcast(tract), "geoid", "left")


def build_features(w: Workload) -> DataFrame:
    rows = home_core(w)
    rows = w.with_nearest_means(rows, "trailheads", lambda: w.trailheads.select("amenity_id", "x", "y"), [5], "head_nn")
    # three nearest parks, shared with the park proximity features
    rows = w.with_nearest_means(rows, "parks", lambda: w.parks.select("objectid", "x", "y"), [1], "park_nn", k=3)
    private = lambda: L.private_schools(w.schools).select("amenity_id", "x", "y")
    rows = w.with_nearest_means(rows, "private_schools", private, [1], "_p").withColumnRenamed("_p1", "privat_dist")
    rows = w.with_count(rows, "playgrounds", lambda: w.playgrounds.select("x", "y"), 500.0, "pgcount500m")
    rows = w.with_layer_distance(rows, "floodplain", "flood_dist")
    out = w.with_layer_distance(rows, "landmark", "landmark_dist")
    dummies = {f"d{i + 1}": F.array_contains("towns", name).cast("int") for i, name in enumerate(BASELINE_TOWNS)}
    return out.withColumns(dummies)


def features(spark: SparkSession, folder: str) -> DataFrame:
    """The checkpointed feature table of a folder (one row per located current home).

    Beyond the baseline columns it carries x, y, geoid, the town names, the
    tract's other estimates and the raw attributes the other models use.
    """
    w = Workload(spark, folder)
    return w.prepared("features", lambda: build_features(w))


def baseline_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per current located home: the 22 baseline predictors and price.

    Home attributes as delivered; age and bath count derived; median income and
    poverty count of the strictly containing tract; distances to the nearest
    landmark and floodplain polygon (0 inside), to the nearest private school,
    trailhead mean over the five nearest and nearest park centroid; playgrounds
    within 500 m; and six town dummies.
    """
    f = features(spark, folder)
    return f.select(*BASELINE_COLUMNS).withColumns({"age": F.col("age").cast("int"), "total_bath": F.col("total_bath").cast("int")})
