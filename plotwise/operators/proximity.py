"""Proximity joins on a grid: radius pairs and counts, k nearest, nearest edge.

No operator here compares every query with every target.  Layers small enough to
send to every task are searched there, beside the queries.  Beyond that size, points
are keyed to square grid cells and matched by equi-joins on cell, so Spark
hash-partitions (or broadcasts, when a side's measured size allows) the work like any
join.

* Radius joins use cells of side r: every pair closer than r lies in a query's
  3x3 block of cells.
* The k-nearest search is exact.  Targets that share a location are collapsed
  first (keeping only the k+1 smallest ids, a bounded top-k), so a crowd of
  copies at one spot never turns into all pairs.  Each query starts at a grid
  level sized to the target density around it and is final once it has k
  candidates within its cell size s: any target closer than s lies in the 3x3
  block.  Queries that are not final move to a level twice as coarse; at the
  coarsest level the block spans every target.  Each round is checkpointed.
* The nearest-edge search widens the same way over boundary segments grouped
  per fine cell, pruning groups by a box lower bound against a vertex upper
  bound, so a far query measures only the edges that can be nearest.
"""

from __future__ import annotations

import logging
import math

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotwise.functions import crs
from plotwise.functions.geometry import segment_distance
from plotwise.operators import cell_lists
from plotwise.session import materialize

log = logging.getLogger(__name__)

#: Largest target side, in rows, that is broadcast to every task.
BROADCAST_ROWS = 2_000_000

#: Queries that one task searches for, where there are more than tasks can run at once.
QUERIES_PER_TASK = 100_000

_NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _small(df: DataFrame, limit: int = BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``limit`` rows (stops scanning past the limit)."""
    return df.limit(limit + 1).count() <= limit


def _maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(df) if _small(df, limit) else df


def _block(cx: Column, cy: Column) -> Column:
    """The 3x3 block of cells around (cx, cy), as an array of structs."""
    return F.array(*[F.struct((cx + dx).alias("cx"), (cy + dy).alias("cy")) for dx, dy in _NEIGHBOURS])


def _dist(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return F.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by))


# ----------------------------------------------------------------------------
# radius joins
# ----------------------------------------------------------------------------

def within_radius_pairs(queries: DataFrame, targets: DataFrame, radius: float, qid: str, tid: str) -> DataFrame:
    """All (qid, tid, dist) with Euclidean distance strictly below ``radius``.

    ``queries``/``targets`` hold an id and x, y (non-null) in metres.
    """
    crs.require_same(crs.system_of(queries, "x"), crs.system_of(targets, "x"))
    q = queries.select(F.col(qid).alias("_q"), F.col("x").alias("_qx"), F.col("y").alias("_qy"))
    q = q.select("*", F.explode(_block(F.floor(F.col("_qx") / radius), F.floor(F.col("_qy") / radius))).alias("_c"))
    q = q.select("_q", "_qx", "_qy", F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy"))
    t = targets.select(F.col(tid).alias("_t"), F.col("x").alias("_tx"), F.col("y").alias("_ty"))
    t = t.withColumns({"cx": F.floor(F.col("_tx") / radius), "cy": F.floor(F.col("_ty") / radius)})
    pairs = q.join(_maybe_broadcast(t), ["cx", "cy"])
    d = _dist(F.col("_qx"), F.col("_qy"), F.col("_tx"), F.col("_ty"))
    return pairs.select(F.col("_q").alias(qid), F.col("_t").alias(tid), d.alias("dist")).filter(F.col("dist") < radius)


def count_within_radius(queries: DataFrame, targets: DataFrame, radius: float, qid: str, name: str) -> DataFrame:
    """(qid, name): number of targets strictly closer than ``radius``; 0 when none.

    Targets at one location are counted together before the join, so the join
    emits at most one row per (query, distinct target location).
    """
    crs.require_same(crs.system_of(queries, "x"), crs.system_of(targets, "x"))
    t = targets.groupBy("x", "y").agg(F.count(F.lit(1)).alias("_m"))
    t = t.select(F.col("x").alias("_tx"), F.col("y").alias("_ty"), "_m",
                 F.floor(F.col("x") / radius).alias("cx"), F.floor(F.col("y") / radius).alias("cy"))
    q = queries.select(F.col(qid).alias("_q"), F.col("x").alias("_qx"), F.col("y").alias("_qy"))
    q = q.select("*", F.explode(_block(F.floor(F.col("_qx") / radius), F.floor(F.col("_qy") / radius))).alias("_c"))
    q = q.select("_q", "_qx", "_qy", F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy"))
    d = _dist(F.col("_qx"), F.col("_qy"), F.col("_tx"), F.col("_ty"))
    j = q.join(_maybe_broadcast(t), (q["cx"] == t["cx"]) & (q["cy"] == t["cy"]) & (d < radius), "left")
    return j.groupBy(F.col("_q").alias(qid)).agg(F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias(name))


# ----------------------------------------------------------------------------
# k nearest neighbours
# ----------------------------------------------------------------------------

def _middle(points: DataFrame) -> float:
    """Side of a square with the area that holds nearly all points, however far the others lie."""
    across = lambda c: F.percentile_approx(c, F.array(F.lit(0.01), F.lit(0.99)), 1000)
    x, y = points.agg(across("x"), across("y")).first()
    return math.sqrt((x[1] - x[0]) * (y[1] - y[0]))


def _extent(frames: list[DataFrame]) -> tuple[float, float, float] | None:
    lo_x = lo_y = math.inf
    hi_x = hi_y = -math.inf
    for f in frames:
        r = f.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
        if r[0] is None:
            continue
        lo_x, lo_y = min(lo_x, r[0]), min(lo_y, r[1])
        hi_x, hi_y = max(hi_x, r[2]), max(hi_y, r[3])
    if lo_x is math.inf:
        return None
    return lo_x, lo_y, max(hi_x - lo_x, hi_y - lo_y, 1.0)


def _nearest_in_tasks(queries: DataFrame, targets: pa.Table, k: int, need: int, exclude_self: bool, kinds: str) -> DataFrame:
    """``nearest`` for a layer that every task can hold.

    Queries are dealt out by place, as neighbours share most of their search.
    """
    tasks = max(2 * queries.sparkSession.sparkContext.defaultParallelism, queries.count() // QUERIES_PER_TASK)
    queries = queries.repartitionByRange(tasks, "_qx", "_qy", "_q")
    ids = targets["_t"].combine_chunks()
    place = np.array([targets["x"].to_numpy(), targets["y"].to_numpy()])
    order = np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable")
    by_id = np.empty(len(order), np.int64)
    by_id[order] = np.arange(len(order))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            qx, qy = batch["_qx"].to_numpy(), batch["_qy"].to_numpy()
            found = list(cell_lists.within_reach(qx, qy, 0.0, place, need, None))
            query = np.repeat(np.array([f[0] for f in found]), [len(f[1]) for f in found])
            target = np.concatenate([f[1] for f in found])
            if exclude_self:
                own = batch["_q"].to_numpy(zero_copy_only=False)[query] == ids.to_numpy(zero_copy_only=False)[target]
                query, target = query[~own], target[~own]
            dx, dy = qx[query] - place[0, target], qy[query] - place[1, target]
            dist = np.sqrt(dx * dx + dy * dy)
            rows = np.lexsort((by_id[target], dist, query))
            query, target, dist = query[rows], target[rows], dist[rows]
            sizes = np.bincount(query, minlength=len(batch))
            rank = np.arange(len(query)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
            best = rank <= k
            yield pa.record_batch([
                batch["_q"].take(pa.array(query[best])), ids.take(pa.array(target[best])),
                pa.array(rank[best].astype(np.int32)), pa.array(dist[best]),
            ], ["_q", "_t", "rank", "dist"])

    return queries.mapInArrow(run, kinds)


def nearest(queries: DataFrame, targets: DataFrame, k: int, qid: str = "qid", tid: str = "tid",
            exclude_self: bool = False, coarse_cells: int = 64, finest_level: int = -12,
            names: tuple[str, str] | None = None, in_tasks: int = cell_lists.MAX_TARGETS) -> DataFrame:
    """Exact k nearest targets of each query: (qid, tid, rank, dist).

    ``names`` renames the two id columns of the output (needed when queries and
    targets use the same id column).

    Ranks run 1..k by (dist, tid); a query with fewer than k targets available
    gets them all.  With ``exclude_self`` a target whose id equals the query's
    id is skipped (queries and targets then share one id space).  Inputs hold
    an id and non-null x, y in metres.

    A layer of up to ``in_tasks`` targets is sent to the tasks that hold the
    queries.  For a larger one, each round joins the pending queries' 3x3 blocks with the target index of
    their level and keeps, per query, the k best candidates within the cell
    size; Spark applies that limit before the shuffle too.  One checkpoint per
    round holds both the finished queries and those that move on, each time by
    twice as many levels.  Densities are counted on cells sized to the area
    that holds nearly all targets, so a target far away does not coarsen them.
    """
    crs.require_same(crs.system_of(queries, "x"), crs.system_of(targets, "x"))
    need = k + (1 if exclude_self else 0)
    out_q, out_t = names or (qid, tid)
    t = targets.select(F.col(tid).alias("_t"), "x", "y")
    # Spark limits each location's ranks before the shuffle (a window group limit).
    w = Window.partitionBy("x", "y").orderBy("_t")
    capped = t.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= need)
    q = queries.select(F.col(qid).alias("_q"), F.col("x").alias("_qx"), F.col("y").alias("_qy"))
    kinds = [f.dataType.simpleString() for f in (q.schema["_q"], t.schema["_t"])]
    shipped = capped.select("_t", "x", "y").limit(in_tasks + 1).toArrow()
    if len(shipped) <= in_tasks:
        found = _nearest_in_tasks(q, shipped, k, need, exclude_self, f"_q {kinds[0]}, _t {kinds[1]}, rank int, dist double")
        return found.withColumnsRenamed({"_q": out_q, "_t": out_t})
    locs = materialize(capped.groupBy("x", "y").agg(F.array_sort(F.collect_list("_t")).alias("_ids")))
    log.debug("nearest: target locations ready")
    ext = _extent([locs, q.select(F.col("_qx").alias("x"), F.col("_qy").alias("y"))])
    empty = q.sparkSession.createDataFrame([], f"{out_q} {kinds[0]}, {out_t} {kinds[1]}, rank int, dist double")
    if ext is None or locs.isEmpty():
        return empty
    ox, oy, span = ext
    coarse = max(_middle(locs), span * 1e-9) / coarse_cells
    top_level = int(math.ceil(math.log2(span / coarse))) + 1

    def cell(v: Column, o: float, s: Column) -> Column:
        return F.floor((v - o) / s)

    def size_of(lv: Column) -> Column:
        return F.lit(coarse) * F.pow(F.lit(2.0), lv.cast("double"))

    # Starting level from the target density around the query: the targets in
    # the 3x3 block of coarse cells, or the overall density where that block
    # holds too few.  The density table has one row per occupied coarse cell.
    kx = cell(F.col("x"), ox, F.lit(coarse))
    ky = cell(F.col("y"), oy, F.lit(coarse))
    per_cell = locs.groupBy(kx.alias("_kx0"), ky.alias("_ky0")).agg(F.sum(F.size("_ids")).alias("_m"))
    spread = per_cell.select("_m", F.explode(_block(F.col("_kx0"), F.col("_ky0"))).alias("_c"))
    dens = spread.groupBy(F.col("_c.cx").alias("_kx"), F.col("_c.cy").alias("_ky")).agg(F.sum("_m").alias("_m9"))
    total = locs.agg(F.sum(F.size("_ids"))).first()[0]
    q = q.withColumns({"_kx": cell(F.col("_qx"), ox, F.lit(coarse)), "_ky": cell(F.col("_qy"), oy, F.lit(coarse))})
    q = q.join(F.broadcast(dens), ["_kx", "_ky"], "left")
    local_r = F.sqrt(F.lit(9.0 * need / math.pi) / F.col("_m9")) * (1.2 * coarse)
    global_r = span * math.sqrt(need / (math.pi * max(total, 1))) * 1.5
    radius = F.when(F.col("_m9") >= need, local_r).otherwise(F.lit(max(global_r, coarse)))
    start = F.ceil(F.log2(radius / F.lit(coarse)))
    level = F.least(F.greatest(start, F.lit(finest_level)), F.lit(top_level)).cast("int")
    pending = q.select("_q", "_qx", "_qy", level.alias("_lvl"))

    # the per-round index holds one row per target location and level
    small_targets = _small(locs, BROADCAST_ROWS // 8)

    results: list[DataFrame] = []
    wider = 1
    while True:
        pending = materialize(pending)
        levels = [r["_lvl"] for r in pending.select("_lvl").distinct().collect()]
        if not levels:
            break
        log.debug("nearest round %d: levels %s", len(results) + 1, sorted(levels))
        idx = locs.select("x", "y", "_ids", F.explode(F.array(*[F.lit(v) for v in levels])).alias("_lvl"))
        idx = idx.withColumns({"cx": cell(F.col("x"), ox, size_of(F.col("_lvl"))),
                               "cy": cell(F.col("y"), oy, size_of(F.col("_lvl")))})
        s = size_of(F.col("_lvl"))
        qb = pending.withColumn("_s", s).select(
            "*", F.explode(_block(cell(F.col("_qx"), ox, s), cell(F.col("_qy"), oy, s))).alias("_c")
        ).select("_q", "_qx", "_qy", "_lvl", "_s", F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy"))
        cand = qb.join(_maybe_broadcast(idx) if small_targets else idx, ["_lvl", "cx", "cy"], "left")
        d = _dist(F.col("_qx"), F.col("_qy"), F.col("x"), F.col("y"))
        last = F.col("_lvl") >= top_level
        # Only targets within the cell size matter: every one of them is in the block.
        keep = last | (d <= F.col("_s"))
        cand = cand.select("_q", "_qx", "_qy", "_lvl", d.alias("dist"),
                           F.explode_outer(F.when(keep, F.col("_ids"))).alias("_t"))
        if exclude_self:
            cand = cand.withColumn("_t", F.nullif("_t", "_q"))
        order = Window.partitionBy("_q").orderBy(F.col("_t").isNull(), "dist", "_t")
        best = cand.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") <= k)
        best = best.groupBy("_q", "_qx", "_qy", "_lvl").agg(
            F.array_sort(F.collect_list(F.when(F.col("_t").isNotNull(), F.struct("dist", "_t")))).alias("_top"))
        best = materialize(best.withColumn("_final", (F.size("_top") == k) | last))
        log.debug("nearest: round ranked")
        done = best.filter("_final").select("_q", F.posexplode("_top").alias("_pos", "_c"))
        results.append(done.select(F.col("_q").alias(out_q), F.col("_c._t").alias(out_t),
                                   (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_c.dist").alias("dist")))
        pending = best.filter(~F.col("_final")).select("_q", "_qx", "_qy", F.least(F.col("_lvl") + wider, F.lit(top_level)).alias("_lvl"))
        wider *= 2
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def mean_of_nearest(pairs: DataFrame, qid: str, ks: list[int], prefix: str) -> DataFrame:
    """(qid, prefix+k...): mean distance to the k nearest, null when fewer than k."""
    aggs = []
    for k in ks:
        within = F.col("rank") <= k
        mean = F.avg(F.when(within, F.col("dist")))
        aggs.append(F.when(F.sum(F.when(within, 1).otherwise(0)) == k, mean).alias(f"{prefix}{k}"))
    return pairs.groupBy(qid).agg(*aggs)


def knn_mean_distances(queries: DataFrame, targets: DataFrame, ks: list[int], qid: str, tid: str,
                       prefix: str) -> DataFrame:
    """One row per query with the mean distance to its k nearest targets for each k."""
    pairs = nearest(queries, targets, max(ks), qid, tid)
    means = mean_of_nearest(pairs, qid, ks, prefix)
    return queries.select(qid).join(means, qid, "left")


# ----------------------------------------------------------------------------
# nearest boundary edge
# ----------------------------------------------------------------------------

def nearest_edge_distance(queries: DataFrame, edges: DataFrame, qid: str, name: str,
                          start_cells: int = 16, growth: int = 4, group_cells: int = 8) -> DataFrame:
    """(qid, name): distance from each query point to the closest edge.

    ``edges`` holds segments (ax, ay, bx, by).  A round with cell size s keys
    every edge to the fine cells (side s / group_cells) its bounding box covers
    and groups the edges per fine cell, with the group's bounding box and one
    of its vertices.  A query meets the groups of its 3x3 block: the nearest
    vertex bounds its distance from above, each group's box from below, and
    only groups whose box is no farther than that bound (and the cell size)
    have their edges measured.  A query whose best edge lies within s is final,
    since every edge that close has a grouped cell in the block; the others
    move to a cell size ``growth`` times larger.  Null when there are no edges.
    """
    crs.require_same(crs.system_of(queries, "x"), crs.system_of(edges, "ax"))
    e = materialize(edges.select("ax", "ay", "bx", "by"))
    q = queries.select(F.col(qid).alias("_q"), F.col("x").alias("_qx"), F.col("y").alias("_qy"))
    pts = e.select(F.col("ax").alias("x"), F.col("ay").alias("y")).unionByName(e.select(F.col("bx").alias("x"), F.col("by").alias("y")))
    ext = _extent([pts, q.select(F.col("_qx").alias("x"), F.col("_qy").alias("y"))])
    if ext is None or e.isEmpty():
        return q.select(F.col("_q").alias(qid), F.lit(None).cast("double").alias(name))
    ox, oy, span = ext
    s = span / start_cells
    pending = q
    results = []
    while True:
        pending = materialize(pending)
        if pending.isEmpty():
            break
        final = s >= span
        log.debug("nearest edge: round with cell size %.1f", s)
        g = s / group_cells
        ex = e.withColumns({
            "_x0": F.floor((F.least("ax", "bx") - ox) / g), "_x1": F.floor((F.greatest("ax", "bx") - ox) / g),
            "_y0": F.floor((F.least("ay", "by") - oy) / g), "_y1": F.floor((F.greatest("ay", "by") - oy) / g),
        })
        fine = ex.select("ax", "ay", "bx", "by", F.explode(F.sequence("_x0", "_x1")).alias("gx"), "_y0", "_y1")
        fine = fine.select("ax", "ay", "bx", "by", "gx", F.explode(F.sequence("_y0", "_y1")).alias("gy"))
        groups = materialize(fine.groupBy("gx", "gy").agg(
            F.min(F.least("ax", "bx")).alias("minx"), F.max(F.greatest("ax", "bx")).alias("maxx"),
            F.min(F.least("ay", "by")).alias("miny"), F.max(F.greatest("ay", "by")).alias("maxy"),
            F.min(F.struct("ax", "ay")).alias("rep"),
            F.collect_list(F.struct("ax", "ay", "bx", "by")).alias("_edges"),
        ).withColumns({"cx": F.floor(F.col("gx") / group_cells), "cy": F.floor(F.col("gy") / group_cells)}))
        boxes = groups.select("cx", "cy", "gx", "gy", "minx", "maxx", "miny", "maxy", "rep")
        members = groups.select("gx", "gy", "_edges")
        qb = pending.select("*", F.explode(_block(F.floor((F.col("_qx") - ox) / s), F.floor((F.col("_qy") - oy) / s))).alias("_c"))
        qb = qb.select("_q", "_qx", "_qy", F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy"))
        cand = qb.join(_maybe_broadcast(boxes), ["cx", "cy"], "left")
        px, py = F.col("_qx"), F.col("_qy")
        bx = F.greatest(F.col("minx") - px, F.lit(0.0), px - F.col("maxx"))
        by = F.greatest(F.col("miny") - py, F.lit(0.0), py - F.col("maxy"))
        lower = F.sqrt(bx * bx + by * by)
        upper = _dist(px, py, F.col("rep.ax"), F.col("rep.ay"))
        per_q = cand.groupBy("_q", "_qx", "_qy").agg(
            F.min(upper).alias("_u"),
            F.collect_list(F.when(F.col("gx").isNotNull(), F.struct(lower.alias("lb"), "gx", "gy"))).alias("_g"))
        bound = F.col("_u") if final else F.least(F.col("_u"), F.lit(s))
        kept = per_q.select("_q", "_qx", "_qy", F.explode_outer(F.filter("_g", lambda z: z["lb"] <= bound)).alias("_k"))
        kept = kept.select("_q", "_qx", "_qy", F.col("_k.gx").alias("gx"), F.col("_k.gy").alias("gy"))
        near = kept.join(_maybe_broadcast(members), ["gx", "gy"], "left")
        near = near.select("_q", "_qx", "_qy", F.explode_outer("_edges").alias("_e"))
        d = segment_distance(px, py, F.col("_e.ax"), F.col("_e.ay"), F.col("_e.bx"), F.col("_e.by"))
        best = near.groupBy("_q", "_qx", "_qy").agg(F.min(d).alias("_d"))
        done = F.lit(True) if final else F.coalesce(F.col("_d") <= s, F.lit(False))
        best = materialize(best.withColumn("_final", done))
        log.debug("nearest edge: round measured")
        results.append(best.filter("_final").select("_q", "_d"))
        if final:
            break
        pending = best.filter(~F.col("_final")).select("_q", "_qx", "_qy")
        s *= growth
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(F.col("_q").alias(qid), F.col("_d").alias(name))
