"""Point-in-polygon joins of points (homes) against polygon layers (zones).

The polygon side is turned into a grid index: one row per grid cell with the
array of zones whose bounding box covers that cell.  Each zone entry carries,
per polygon part, only the edges that touch the cell's row band and reach the
cell's left side: exactly the edges a ray cast from a point of the cell
towards +x can cross, and the only ones a boundary point can lie on.  A cell that no edge
of a zone touches lies inside or outside it as a whole, so its points need no test: the
zone is marked as covering the cell, or left out.  Every point looks up exactly one cell
with an equi-join, then tests only the zones listed there.  Because a point meets one index row, the left
join needs no regrouping: the matches come back as an array column on the
point's own row, and are exploded, reduced or tested as each job needs.

The index is broadcast when its measured size is under ``broadcast_limit``
bytes (polygon layers are small and fixed); otherwise the points are shuffled
by cell, where adaptive execution splits cells that hold a hot district.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotwise.functions import crs
from plotwise.functions import geometry as geo

#: Largest index, in bytes, that is broadcast to every task.
BROADCAST_LIMIT = 256 * 1024 * 1024

#: Cells along the longer side of the layer's extent when no size is given.
CELLS_PER_SIDE = 64

#: Each of these cells is split into this many per side, so that few points lie in a cell that a boundary crosses.
FINER = 4


@dataclass
class ZoneIndex:
    cells: DataFrame
    attrs: list[str]
    origin: tuple[float, float]
    cell_size: float
    broadcast: bool
    system: str | None = None

    def cell_of(self, x: Column, y: Column) -> tuple[Column, Column]:
        ox, oy = self.origin
        return (F.floor((x - ox) / self.cell_size), F.floor((y - oy) / self.cell_size))


def build_index(zones: DataFrame, attrs: list[str], cell_size: float | None = None,
                broadcast_limit: int = BROADCAST_LIMIT) -> ZoneIndex:
    """Grid index of projected polygons.

    ``zones`` holds ``attrs`` and a projected ``geometry``.  Zones with a null
    or empty geometry never match.  The index is small (it grows with the
    polygon layer, not with the points) and is kept in memory; a lost block is
    recomputed from its source.
    """
    z = zones.filter(F.col("geometry").isNotNull() & (F.size("geometry") > 0))
    z = z.select(*attrs, geo.bounding_box(F.col("geometry")).alias("bb"), F.transform(geo.polygon_edges(F.col("geometry")), F.flatten).alias("edges"))
    z = z.persist()
    ext = z.agg(F.min("bb.minx"), F.min("bb.miny"), F.max("bb.maxx"), F.max("bb.maxy"), F.count(F.lit(1))).first()
    if ext is None or ext[4] == 0 or ext[0] is None:
        ox = oy = 0.0
        size = cell_size or 1.0
    else:
        ox, oy = float(ext[0]), float(ext[1])
        span = max(float(ext[2]) - ox, float(ext[3]) - oy, 1e-9)
        size = cell_size or span / CELLS_PER_SIDE
    cx0 = F.floor((F.col("bb.minx") - ox) / size)
    cx1 = F.floor((F.col("bb.maxx") - ox) / size)
    cy0 = F.floor((F.col("bb.miny") - oy) / size)
    cy1 = F.floor((F.col("bb.maxy") - oy) / size)
    per_cell = z.select(
        *attrs, "bb", "edges", F.explode(F.sequence(cx0, cx1)).alias("_cx"), cy0.alias("_cy0"), cy1.alias("_cy1")
    ).select(*attrs, "bb", "edges", "_cx", F.explode(F.sequence("_cy0", "_cy1")).alias("_cy"))
    margin = size * 1e-9

    def reaching(cells: DataFrame, side: float) -> DataFrame:
        y_lo, x_lo = (F.lit(o) + F.col(c) * side - margin for o, c in ((oy, "_cy"), (ox, "_cx")))
        return cells.withColumn("edges", geo.edges_reaching(F.col("edges"), y_lo, y_lo + side + 2 * margin, x_lo))

    steps = range(FINER)
    inner = F.array(*[F.struct((F.col("_cx") * FINER + i).alias("_cx"), (F.col("_cy") * FINER + j).alias("_cy")) for i in steps for j in steps])
    split = reaching(per_cell, size).select(*attrs, "bb", "edges", F.explode(inner).alias("_c")).select(*attrs, "bb", "edges", "_c.*")
    size /= FINER
    x_hi = F.lit(ox) + (F.col("_cx") + 1) * size + margin
    crossed = F.exists("edges", lambda part: F.exists(part, lambda e: F.least(e["ax"], e["bx"]) <= x_hi))
    centre = [F.lit(o) + (F.col(c) + 0.5) * size for o, c in ((ox, "_cx"), (oy, "_cy"))]
    fine = reaching(split, size).withColumn("whole", ~crossed)
    fine = fine.filter(~F.col("whole") | geo.within_flat(F.col("edges"), *centre))
    edges = F.when(F.col("whole"), F.slice("edges", 1, 0)).otherwise(F.col("edges"))
    entry = F.struct(*[F.col(a) for a in attrs], F.col("bb"), "whole", edges.alias("edges"))
    cells = fine.select("_cx", "_cy", entry.alias("zone")).groupBy("_cx", "_cy").agg(F.collect_list("zone").alias("_zones"))
    cells = cells.persist()
    stats = cells.agg(
        F.sum(F.aggregate("_zones", F.lit(0), lambda acc, zz: acc + F.size(F.flatten(zz["edges"])))),
        F.count(F.lit(1)),
    ).first()
    z.unpersist()
    edges_total, rows = stats[0] or 0, stats[1]
    approx_bytes = int(edges_total) * 48 + rows * 64
    return ZoneIndex(cells, list(attrs), (ox, oy), float(size), approx_bytes <= broadcast_limit, crs.system_of(zones, "geometry"))


def match(points: DataFrame, index: ZoneIndex, predicate: str = "within", x: str = "x", y: str = "y",
          out: str = "zones") -> DataFrame:
    """Add ``out``: array of the zones (as structs of ``index.attrs``) that match each point.

    ``predicate`` is ``"within"`` (strict interior) or ``"intersects"``
    (boundary included).  Points with a null coordinate get an empty array.
    """
    crs.require_same(crs.system_of(points, x), index.system)
    test = geo.FLAT_PREDICATES[predicate]
    cx, cy = index.cell_of(F.col(x), F.col(y))
    pts = points.withColumns({"_cx": cx, "_cy": cy})
    cells = F.broadcast(index.cells) if index.broadcast else index.cells
    joined = pts.join(cells, ["_cx", "_cy"], "left")
    px, py = F.col(x), F.col(y)

    def hit(zz: Column) -> Column:
        bb = zz["bb"]
        in_box = px.between(bb["minx"], bb["maxx"]) & py.between(bb["miny"], bb["maxy"])
        return zz["whole"] | (in_box & test(zz["edges"], px, py))

    found = F.filter(F.coalesce(F.col("_zones"), F.array()), hit)
    slim = F.transform(found, lambda zz: F.struct(*[zz[a].alias(a) for a in index.attrs]))
    return joined.withColumn(out, slim).drop("_cx", "_cy", "_zones")


def explode_matches(df: DataFrame, attrs: list[str], column: str = "zones", keep_unmatched: bool = True) -> DataFrame:
    """One row per (point, matched zone); unmatched points keep one null row if asked."""
    gen = F.explode_outer if keep_unmatched else F.explode
    others = [c for c in df.columns if c != column]
    exploded = df.select(*others, gen(column).alias("_z"))
    return exploded.select(*others, *[F.col("_z")[a].alias(a) for a in attrs])


def smallest_match(column: str = "zones") -> Column:
    """The matched zone with the smallest first attribute, or null."""
    return F.try_element_at(F.array_sort(F.col(column)), F.lit(1))


def distinct_values(column: str, field: str) -> Column:
    """Distinct values of one field among the matches (a point counted once per value)."""
    return F.array_distinct(F.transform(F.col(column), lambda z: z[field]))
