"""Prepared inputs shared by the jobs: current homes and projected layers.

``Workload`` reads a folder of the workload's tables and exposes the prepared
layers lazily.  Small fixed layers (tracts, towns, neighbourhoods, special
areas) are projected once and indexed for point-in-polygon joins; the large
homes table is only ever scanned with the columns a job needs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotwise.operators import cell_lists as C
from plotwise.operators import homes as H
from plotwise.operators import layers as L
from plotwise.operators import overlay as O
from plotwise.operators import proximity as P
from plotwise.plans.store import store
from plotwise.sources import census, geojson, kml
from plotwise.session import materialize
from plotwise.sources.tables import Tables


class Workload:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables = Tables(spark, folder)

    @cached_property
    def store(self) -> dict:
        return store(self.spark, self.folder)

    def prepared(self, name: str, build) -> DataFrame:
        """A prepared table, checkpointed once per session and state of the folder."""
        if name not in self.store:
            self.store[name] = materialize(build())
        return self.store[name]

    def index(self, name: str, zones, attrs: list[str]) -> O.ZoneIndex:
        """The polygon index of one layer, built once per session and state of the folder."""
        key = f"index:{name}"
        if key not in self.store:
            self.store[key] = O.build_index(zones(), attrs)
        return self.store[key]

    # homes -----------------------------------------------------------------
    def homes(self, *columns: str) -> DataFrame:
        """Latest version of every home with the given columns (all when none).

        Only the named columns are read and carried through the de-duplication;
        ``geometry`` comes back as ``x``/``y``.
        """
        raw = self.tables.homes
        if columns:
            wanted = ["musa_id", "last_update"] + [c for c in columns if c not in ("musa_id", "last_update", "x", "y")]
            if "x" in columns or "y" in columns:
                wanted.append("geometry")
            raw = raw.select(*dict.fromkeys(wanted))
        out = H.with_xy(H.current(raw))
        if columns:
            out = out.select("musa_id", *[c for c in dict.fromkeys(columns) if c != "musa_id"])
        return out

    def located(self, *columns: str) -> DataFrame:
        """Current homes with a location; always carries x and y."""
        cols = list(dict.fromkeys([*columns, "x", "y"])) if columns else []
        return self.homes(*cols).filter(F.col("x").isNotNull() & F.col("y").isNotNull())

    def labelled(self, *columns: str) -> DataFrame:
        """Current located homes with to_predict 0 and a price."""
        cols = list(dict.fromkeys([*columns, "price", "to_predict"])) if columns else []
        return self.located(*cols).filter((F.col("to_predict") == 0) & F.col("price").isNotNull())

    # census tracts -----------------------------------------------------------
    @cached_property
    def tract_estimates(self) -> DataFrame:
        """(geoid, nine estimates) for the census vintage, suppressed values null."""
        return census.estimates_wide(self.tables.tract_estimates)

    @cached_property
    def tract_shapes(self) -> DataFrame:
        """Tract boundaries projected into the homes' plane."""
        return L.project_polygons(self.tables.tract_shapes.select("geoid", "name", "geometry"))

    @cached_property
    def tract_attributes(self) -> DataFrame:
        """(geoid, estimates..., area_km2, pop_den) for every tract boundary."""
        area = L.area_density(self.tract_shapes, None)
        out = area.join(self.tract_estimates, "geoid", "left")
        return out.withColumn("pop_den", F.when(F.col("area_km2") != 0, F.try_divide(F.col("tot_pop"), F.col("area_km2"))))

    @property
    def tract_index(self) -> O.ZoneIndex:
        return self.index("tracts", lambda: self.tract_shapes, ["geoid"])

    # towns -------------------------------------------------------------------
    @cached_property
    def municipalities(self) -> DataFrame:
        return L.project_polygons(self.tables.municipalities.select("muni_id", "zonedesc", "geometry"))

    @property
    def town_index(self) -> O.ZoneIndex:
        return self.index("towns", lambda: self.municipalities, ["muni_id", "zonedesc"])

    @cached_property
    def town_names(self) -> list[str]:
        """Distinct town names in order of their first muni_id."""
        rows = self.tables.municipalities.groupBy("zonedesc").agg(F.min("muni_id").alias("m")).orderBy("m").collect()
        return [r["zonedesc"] for r in rows]

    # neighbourhoods ----------------------------------------------------------
    @cached_property
    def neighbourhoods(self) -> DataFrame:
        parsed = kml.placemark_polygons(self.tables.neighbourhood_placemarks)
        return L.project_polygons(parsed.select("name", "geometry"))

    @property
    def neighbourhood_index(self) -> O.ZoneIndex:
        return self.index("neighbourhoods", lambda: self.neighbourhoods, ["name"])

    # special areas -----------------------------------------------------------
    def special_layer(self, layer: str) -> DataFrame:
        sa = self.tables.special_areas.filter(F.col("layer") == layer).select("area_id", "geometry")
        return L.project_polygons(sa)

    def special_index(self, layer: str) -> O.ZoneIndex:
        return self.index(f"special:{layer}", lambda: self.special_layer(layer), ["area_id"])

    # parks and amenities -----------------------------------------------------
    @cached_property
    def open_space(self) -> DataFrame:
        return geojson.parse_features(self.tables.open_space_features, "feature")

    @property
    def parks(self) -> DataFrame:
        """Park centroids (objectid, park_group, x, y) in metres."""
        return self.prepared("parks", lambda: L.park_points(self.open_space))

    def amenities(self, layer: str) -> DataFrame:
        return self.prepared(f"amenities:{layer}", lambda: L.amenity_points(self.tables.amenities, layer))

    @property
    def points(self) -> DataFrame:
        """(musa_id, x, y) of the located current homes."""
        return self.prepared("home_points", lambda: self.located("x", "y"))

    def near(self, name: str, targets: Callable[[], DataFrame], k: int | None = None, radius: float | None = None) -> C.Lists | None:
        """What lies near each cell that holds homes, made once per layer; None for a layer too large to send to tasks.

        Lists too long to broadcast are made again for smaller cells, so that a home
        measures few targets however dense the layer is.
        """
        key = f"near:{name}:{k}:{radius}"
        if key not in self.store:
            found = C.lists(self.grid(C.MAX_CELLS), targets(), k, radius)
            if found is not None and not found.small:
                found = C.lists(self.grid(C.MAX_FINE_CELLS), targets(), k, radius)
            self.store[key] = found
        return self.store[key]

    def grid(self, most: int) -> C.Grid:
        """The cells that hold homes, ``most`` at most."""
        key = f"grid:{most}"
        if key not in self.store:
            self.store[key] = C.occupied(self.points, most)
        return self.store[key]

    def with_nearest_means(self, homes: DataFrame, name: str, targets: Callable[[], DataFrame], ks: list[int], prefix: str,
                           k: int | None = None) -> DataFrame:
        """Add each home's mean distance to its nearest targets, for each number in ``ks``.

        ``homes`` are located current homes with musa_id, x and y; ``targets`` builds (an
        id, x, y).  Jobs that give one layer the same ``k`` share its lists.
        """
        most = k or max(ks)
        found = self.near(name, targets, k=most)
        if found is None:
            layer = targets()
            return homes.join(P.knn_mean_distances(homes, layer, ks, "musa_id", layer.columns[0], prefix), "musa_id", "left")
        rows = found.join(homes).withColumn("_nearest", C.nearest_distances(most))
        return rows.withColumns(C.mean_distances(F.col("_nearest"), ks, prefix)).drop("near", "inside", "_nearest")

    def with_count(self, homes: DataFrame, name: str, targets: Callable[[], DataFrame], radius: float, out: str) -> DataFrame:
        """Add the number of targets (x, y) closer than ``radius`` to each home."""
        found = self.near(name, targets, radius=radius)
        if found is None:
            return homes.join(P.count_within_radius(homes, targets(), radius, "musa_id", out), "musa_id", "left")
        return found.join(homes).withColumn(out, C.count_within(radius)).drop("near", "inside")

    def with_layer_distance(self, homes: DataFrame, layer: str, out: str) -> DataFrame:
        """Add each home's distance to the nearest polygon of a special layer; 0 in or on one."""
        edges = lambda: L.segments(self.special_layer(layer), "area_id").drop("area_id")
        homes = O.match(homes, self.special_index(layer), "intersects", out="_in")
        found = self.near(layer, edges, k=1)
        if found is None:
            rows = homes.join(P.nearest_edge_distance(homes, edges(), "musa_id", "_edge"), "musa_id", "left")
        else:
            rows = found.join(homes).withColumn("_edge", C.nearest_edge()).drop("near", "inside")
        return rows.withColumn(out, F.when(F.size("_in") > 0, 0.0).otherwise(F.col("_edge"))).drop("_in", "_edge")

    @cached_property
    def trailheads(self) -> DataFrame:
        return self.amenities("trailhead")

    @cached_property
    def playgrounds(self) -> DataFrame:
        return self.amenities("playground").filter(F.col("propid").isNotNull())

    @cached_property
    def schools(self) -> DataFrame:
        return self.amenities("school")


def home_tracts(w: Workload, points: DataFrame, predicate: str = "within") -> DataFrame:
    """Add ``geoid``: the smallest geoid of the tracts containing each point."""
    m = O.match(points, w.tract_index, predicate, out="_tracts")
    return m.withColumn("geoid", O.smallest_match("_tracts")["geoid"]).drop("_tracts")
