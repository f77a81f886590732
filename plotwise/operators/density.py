"""Two-dimensional Gaussian kernel density of point layers on a regular grid.

Per group (a layer), the density is evaluated at ``nodes`` x ``nodes`` grid
points spanning the range of x and of y:

    f(gx, gy) = sum_i phi((gx - x_i) / hx) * phi((gy - y_i) / hy) / (n * hx * hy)

with phi the standard normal density and the kernel standard deviation per
axis a quarter of the normal reference bandwidth
``4 * 1.06 * min(sd, IQR / 1.34) * n ** (-1/5)`` (sample sd, quartiles by
linear interpolation).  When min(sd, IQR / 1.34) is 0 the sd is used; a group
whose sd is 0 or that has fewer than two points gets null densities.

The kernel is a product of one factor for each axis, so a task adds up its points
by multiplying two small matrices and sends on one row per (group, node), whatever
the number of points.  Densities are then cut into ``levels`` equal-width bands
between the group's smallest and largest grid value.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotwise.operators import ranking as R

#: Largest number of groups whose statistics are broadcast to every task.
BROADCAST_GROUPS = 100_000

#: Groups whose sums a task holds before it sends them on.
HELD_GROUPS = 200


def _quartiles(pts: DataFrame, group: str, axis: str) -> DataFrame:
    q = R.exact_quantiles(pts, axis, [0.25, 0.75], group=group)
    return q.groupBy(group).agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias(f"_{axis}25"),
        F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias(f"_{axis}75"),
    )


def _kernel_sd(sd: str, q25: str, q75: str) -> F.Column:
    iqr = (F.col(q75) - F.col(q25)) / 1.34
    spread = F.when(F.least(F.col(sd), iqr) > 0, F.least(F.col(sd), iqr)).otherwise(F.col(sd))
    h = 1.06 * spread * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    return F.when((F.col("n") >= 2) & (h > 0), h)


def _grid_sums(batches: Iterator[pa.RecordBatch], nodes: int) -> Iterator[pa.RecordBatch]:
    """A task's kernel sums at every node of every group that it has points of.

    The kernel is a product of one factor for each axis, so all sums of a group are the
    product of two matrices of points by nodes.
    """
    at = np.arange(nodes)
    held: dict = {}

    def factors(v: np.ndarray, lo: float, hi: float, step: float, h: float) -> np.ndarray:
        z = (np.where(at == nodes - 1, hi, lo + at * step) - v[:, None]) / h
        return np.exp(z * z * -0.5) / math.sqrt(2.0 * math.pi)

    def sums() -> Iterator[pa.RecordBatch]:
        for key, total in held.items():
            ix, iy = np.divmod(np.arange(nodes * nodes, dtype=np.int32), nodes)
            yield pa.record_batch({"_g": pa.array([key] * len(ix)), "ix": ix, "iy": iy, "_w": total.ravel()})
        held.clear()

    for batch in batches:
        for key, rows in batch.to_pandas().groupby("_g"):
            one = rows.iloc[0]
            wx = factors(rows["x"].to_numpy(), one["_x0"], one["_x1"], one["_stx"], one["_hx"])
            wy = factors(rows["y"].to_numpy(), one["_y0"], one["_y1"], one["_sty"], one["_hy"])
            held[key] = held.get(key, 0.0) + wx.T @ wy
            if len(held) >= HELD_GROUPS:
                yield from sums()
    yield from sums()


def kernel_density_grid(points: DataFrame, group: str, nodes: int = 100, levels: int = 40) -> DataFrame:
    """(group, ix, iy, x, y, density, level) for every grid node of every group.

    ``points`` holds ``group``, x and y (rows with a null coordinate are
    ignored).  ``ix``/``iy`` run 0..nodes-1; ``level`` runs 1..levels.
    """
    pts = points.select(group, "x", "y").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = pts.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("x").alias("_sdx"), F.stddev_samp("y").alias("_sdy"),
        F.min("x").alias("_x0"), F.max("x").alias("_x1"), F.min("y").alias("_y0"), F.max("y").alias("_y1"),
    )
    stats = stats.join(_quartiles(pts, group, "x"), group).join(_quartiles(pts, group, "y"), group)
    stats = stats.withColumns({"_hx": _kernel_sd("_sdx", "_x25", "_x75"), "_hy": _kernel_sd("_sdy", "_y25", "_y75"),
                               "_stx": (F.col("_x1") - F.col("_x0")) / (nodes - 1),
                               "_sty": (F.col("_y1") - F.col("_y0")) / (nodes - 1)})
    stats = stats.select(group, "n", "_hx", "_hy", "_x0", "_x1", "_y0", "_y1", "_stx", "_sty").cache()
    small = stats.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
    shared = F.broadcast(stats) if small else stats

    def node(k: str, lo: str, hi: str, step: str) -> F.Column:
        return F.when(F.col(k) == nodes - 1, F.col(hi)).otherwise(F.col(lo) + F.col(k) * F.col(step))

    usable = F.col("_hx").isNotNull() & F.col("_hy").isNotNull()
    near = pts.join(shared, group).filter(usable).select(F.col(group).alias("_g"), "x", "y", "_hx", "_hy", "_x0", "_x1", "_y0", "_y1", "_stx", "_sty")
    kind = points.schema[group].dataType.simpleString()
    parts = near.mapInArrow(lambda batches: _grid_sums(batches, nodes), f"_g {kind}, ix int, iy int, _w double")
    sums = parts.groupBy(F.col("_g").alias(group), "ix", "iy").agg(F.sum("_w").alias("_sum"))

    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(nodes - 1))).alias("ix"))
    grid = grid.select("*", F.explode(F.sequence(F.lit(0), F.lit(nodes - 1))).alias("iy"))
    dens = F.when(usable, F.coalesce(F.col("_sum"), F.lit(0.0)) / (F.col("n") * F.col("_hx") * F.col("_hy")))
    g = grid.join(sums, [group, "ix", "iy"], "left").select(
        group, "ix", "iy", node("ix", "_x0", "_x1", "_stx").alias("x"), node("iy", "_y0", "_y1", "_sty").alias("y"),
        dens.alias("density"))
    bounds = g.groupBy(group).agg(F.min("density").alias("_dmin"), F.max("density").alias("_dmax"))
    g = g.join(F.broadcast(bounds) if small else bounds, group)
    width = F.col("_dmax") - F.col("_dmin")
    band = F.when(width > 0, F.least(F.lit(levels), F.floor((F.col("density") - F.col("_dmin")) / width * levels) + 1))
    level = F.when(F.col("density").isNotNull(), F.coalesce(band, F.lit(1))).cast("int")
    return g.select(group, "ix", "iy", "x", "y", "density", level.alias("level"))
