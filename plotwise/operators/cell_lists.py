"""What lies near each occupied grid cell, so that points find their neighbours on their own row.

A layer of targets (points, or the boundary edges of polygons) is small beside the points
that ask about it.  For every cell that holds such a point, one row lists the targets that
can matter to any place in the cell, as bounds on distances prove: for the k nearest, those
no farther from the cell's centre than the k-th nearest plus the cell's diagonal; for a
count within a radius, those that some places of the cell reach and others do not, beside
the number that all of them reach.  The lists are joined to the points by cell, broadcast
when they are small, so points are neither moved nor multiplied.

Only occupied cells are listed, and their size follows their number, so a point far away
from all others adds one cell and changes nothing else.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotwise.functions import crs
from plotwise.session import materialize

#: Most occupied cells of a grid; their number follows the area where points lie, not how many there are.
MAX_CELLS = 200_000
#: The same for layers so dense that their lists are joined by a shuffle; small cells keep these lists short.
MAX_FINE_CELLS = 16 * MAX_CELLS
#: Largest target layer, in rows, that is sent to the tasks that make the lists (64 MB).
MAX_TARGETS = 4_000_000
#: Largest lists, in entries, that are broadcast to the points; larger ones are joined by a shuffle.
MAX_BROADCAST = 4_000_000
#: Cells times targets that are compared in one step.
TOGETHER = 1 << 15
#: Tasks that make the lists of a layer, at least.
PARTS = 32
#: Cells that one task lists, where there are more.
CELLS_PER_TASK = 20_000
#: Listed targets that are measured by one plain expression each.
SLOTS = 32


@dataclass
class Grid:
    """Square cells of one size, and those of them that hold points."""

    cells: DataFrame
    origin: tuple[float, float]
    size: float
    system: str | None = None

    def of(self, x: Column, y: Column) -> tuple[Column, Column]:
        return F.floor((x - self.origin[0]) / self.size).alias("cx"), F.floor((y - self.origin[1]) / self.size).alias("cy")


def occupied(points: DataFrame, most: int = MAX_CELLS) -> Grid:
    """A fine grid on which ``points`` (x, y in metres) occupy ``most`` cells at most.

    The size starts from the area that holds nearly all points, with room for the others,
    and doubles while too many cells are occupied.
    """
    system = crs.system_of(points, "x")
    across = lambda c: F.percentile_approx(c, F.array(F.lit(0.01), F.lit(0.99)), 1000)
    box = points.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y"), across("x"), across("y")).first()
    if box[0] is None:
        return Grid(points.select(F.lit(0).cast("bigint").alias("cx"), F.lit(0).cast("bigint").alias("cy")).limit(0), (0.0, 0.0), 1.0, system)
    span = max(box[2] - box[0], box[3] - box[1], 1.0)
    area = (box[4][1] - box[4][0]) * (box[5][1] - box[5][0])
    grid = Grid(points, (box[0], box[1]), max(math.sqrt(1.2 * area / most), span / 2**40), system)
    cells = materialize(points.select(*grid.of(F.col("x"), F.col("y"))).distinct())
    while (number := cells.count()) > most:
        grid.size *= 2
        cells = materialize(cells.select(F.floor(F.col("cx") / 2).alias("cx"), F.floor(F.col("cy") / 2).alias("cy")).distinct())
    grid.cells = cells.repartitionByRange(max(PARTS, number // CELLS_PER_TASK), "cx", "cy")
    return grid


@dataclass
class Lists:
    """Per occupied cell the targets ``near`` it and how many are ``inside`` the radius for sure."""

    grid: Grid
    rows: DataFrame
    small: bool

    def join(self, points: DataFrame) -> DataFrame:
        """``points`` with the columns ``near`` and ``inside`` of their cell."""
        crs.require_same(crs.system_of(points, "x"), self.grid.system)
        cx, cy = self.grid.of(F.col("x"), F.col("y"))
        rows = F.broadcast(self.rows) if self.small else self.rows
        return points.withColumns({"cx": cx, "cy": cy}).join(rows, ["cx", "cy"], "left").drop("cx", "cy")


def _point_distance(px: np.ndarray, py: np.ndarray, t: np.ndarray) -> np.ndarray:
    return np.hypot(px - t[0], py - t[1])


#: An edge as its start, direction and length, which makes its distance a short expression.
EDGE = ["ax", "ay", "ux", "uy", "length"]


def _directed(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray) -> np.ndarray:
    length = np.hypot(bx - ax, by - ay)
    whole = np.where(length > 0, length, 1.0)
    return np.array([ax, ay, np.where(length > 0, (bx - ax) / whole, 1.0), (by - ay) / whole, length])


def _edge_distance(px: np.ndarray, py: np.ndarray, t: np.ndarray) -> np.ndarray:
    dx, dy = px - t[0], py - t[1]
    along = dx * t[2] + dy * t[3]
    return np.hypot(dx * t[3] - dy * t[2], np.maximum(np.maximum(-along, along - t[4]), 0))


def within_reach(x: np.ndarray, y: np.ndarray, half: float, targets: np.ndarray, k: int | None, radius: float | None) -> Iterator[tuple]:
    """(cell, targets, number inside) for cells with centres x, y and half diagonal ``half``.

    Cells of no size are places, and what matters to them is what they ask for.
    Cells are split into halves along their longer side; what cannot matter to any cell of
    a half is left behind.
    """
    distance = _edge_distance if len(targets) == len(EDGE) else _point_distance

    def mattering(d: np.ndarray, reach: float, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which targets matter within ``reach`` of each place, and how many lie inside the radius."""
        reach = reach * (1 + 1e-9) + 1e-6
        if radius is not None:
            return np.abs(d - radius) <= reach, (d + reach < radius).sum(1)
        if len(left) <= k:
            return np.ones(d.shape, bool), np.zeros(len(d), np.int64)
        return d <= np.partition(d, k - 1, 1)[:, k - 1 : k] + 2 * reach, np.zeros(len(d), np.int64)

    stack = [(np.arange(len(x)), np.arange(targets.shape[1]), 0)]
    while stack:
        cells, left, inside = stack.pop()
        if len(cells) == 1 or len(cells) * len(left) <= TOGETHER:
            keep, more = mattering(distance(x[cells, None], y[cells, None], targets[:, left]), half, left)
            yield from ((c, left[kept], inside + m) for c, kept, m in zip(cells, keep, more, strict=True))
            continue
        lo_x, hi_x, lo_y, hi_y = x[cells].min(), x[cells].max(), y[cells].min(), y[cells].max()
        reach = half + math.hypot(hi_x - lo_x, hi_y - lo_y) / 2
        keep, more = mattering(distance((lo_x + hi_x) / 2, (lo_y + hi_y) / 2, targets[:, left])[None], reach, left)
        left, inside = left[keep[0]], inside + more[0]
        side, middle = (x, (lo_x + hi_x) / 2) if hi_x - lo_x >= hi_y - lo_y else (y, (lo_y + hi_y) / 2)
        first = side[cells] <= middle
        stack += [(cells[first], left, inside), (cells[~first], left, inside)]


def lists(grid: Grid, targets: DataFrame, k: int | None = None, radius: float | None = None) -> Lists | None:
    """Lists of the targets that matter to each cell, for the ``k`` nearest or a count within ``radius``.

    ``targets`` holds points (x, y) or edges (ax, ay, bx, by).  Returns None for layers
    beyond ``MAX_TARGETS`` rows, which are not sent to tasks.
    """
    names = ["ax", "ay", "bx", "by"] if "ax" in targets.columns else ["x", "y"]
    crs.require_same(grid.system, crs.system_of(targets, names[0]))
    found = targets.select(*[F.col(c).cast("double") for c in names]).limit(MAX_TARGETS + 1).toArrow()
    if len(found) > MAX_TARGETS:
        return None
    items = np.array([found[c].to_numpy() for c in names]).reshape(len(names), -1)
    if "ax" in names:
        names, items = EDGE, _directed(*items)
    (ox, oy), size = grid.origin, grid.size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            cx, cy = (batch[c].to_numpy() for c in ("cx", "cy"))
            done = list(within_reach(ox + (cx + 0.5) * size, oy + (cy + 0.5) * size, size * math.sqrt(0.5), items, k, radius))
            cells = np.array([d[0] for d in done])
            ends = np.cumsum([0, *(len(d[1]) for d in done)]).astype(np.int32)
            at = np.concatenate([d[1] for d in done])
            entries = pa.StructArray.from_arrays([pa.array(items[i, at]) for i in range(len(names))], names)
            yield pa.record_batch({
                "cx": cx[cells], "cy": cy[cells], "near": pa.ListArray.from_arrays(ends, entries),
                "inside": np.array([d[2] for d in done], np.int64),
            })

    entry = ", ".join(f"{c}: double" for c in names)
    rows = materialize(grid.cells.mapInArrow(run, f"cx bigint, cy bigint, near array<struct<{entry}>>, inside bigint"))
    total = rows.agg(F.sum(F.size("near") + 1)).first()[0] or 0
    return Lists(grid, rows, total <= MAX_BROADCAST)


def _to(entry: Column) -> Column:
    return F.hypot(F.col("x") - entry["x"], F.col("y") - entry["y"])


def _to_edge(entry: Column) -> Column:
    dx, dy = F.col("x") - entry["ax"], F.col("y") - entry["ay"]
    along = dx * entry["ux"] + dy * entry["uy"]
    return F.hypot(dx * entry["uy"] - dy * entry["ux"], F.greatest(-along, along - entry["length"], F.lit(0.0)))


def _slots(distance: Callable[[Column], Column]) -> list[Column]:
    """Distance to each of the first ``SLOTS`` listed targets, null where the list has ended."""
    return [distance(F.get("near", F.lit(i))) for i in range(SLOTS)]


def _measured(in_slots: Column, in_list: Column) -> Column:
    """``in_slots`` for lists that fit the slots, else ``in_list``; null without a list.

    Spark compiles plain expressions but interprets functions of array elements, which
    takes many times as long for each target.
    """
    return F.when(F.size("near") <= SLOTS, in_slots).when(F.col("near").isNotNull(), in_list)


def nearest_distances(k: int) -> Column:
    """Distances to the k nearest listed points, rising; fewer if the layer has fewer."""
    slots = F.sort_array(F.array(*[F.coalesce(d, F.lit(math.inf)) for d in _slots(_to)]))
    return _measured(F.slice(slots, F.lit(1), F.least(F.size("near"), F.lit(k))), F.slice(F.sort_array(F.transform("near", _to)), 1, k))


def count_within(radius: float) -> Column:
    """Number of points closer than ``radius``."""
    slots = reduce(operator.add, [F.when(d < radius, 1).otherwise(0) for d in _slots(_to)])
    return F.col("inside") + _measured(slots, F.size(F.filter("near", lambda t: _to(t) < radius)))


def nearest_edge() -> Column:
    """Distance to the nearest listed edge; null if there is none."""
    return _measured(F.least(*_slots(_to_edge)), F.array_min(F.transform("near", _to_edge)))


def mean_distances(distances: Column, ks: list[int], prefix: str) -> dict[str, Column]:
    """Mean of the first k distances for each k, null where there are fewer."""
    total = lambda k: reduce(operator.add, [F.get(distances, F.lit(i)) for i in range(k)])
    return {f"{prefix}{k}": F.when(F.size(distances) >= k, total(k) / k) for k in ks}
