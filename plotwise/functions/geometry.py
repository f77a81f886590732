"""Polygon geometry as higher-order array expressions.

Geometry columns are plain Spark types:

* point: ``struct<x:double, y:double>``
* multipolygon: ``array<array<array<point>>>`` (part, ring, vertex); ring 0 of
  each part is its shell, later rings are holes; rings are closed and may wind
  either way.

For joins the rings are turned once into edge arrays
(``struct<ax, ay, bx, by>``), so each candidate test only scans edges.  The
point-in-polygon test is the even-odd crossing rule over all rings of a part
(so holes need no special case) with an exact on-edge test for the boundary;
both avoid division, so degenerate edges never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ring_edges(ring: Column) -> Column:
    """Edges of a closed ring as ``array<struct<ax, ay, bx, by>>``."""
    m = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(
        F.slice(ring, 1, m),
        F.slice(ring, 2, m),
        lambda a, b: F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")),
    )


def polygon_edges(geometry: Column) -> Column:
    """Multipolygon to ``array<array<array<edge>>>`` (part, ring, edge)."""
    return F.transform(geometry, lambda part: F.transform(part, ring_edges))


def _cross(e: Column, px: Column, py: Column) -> Column:
    return (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])


def _ray_crosses(e: Column, px: Column, py: Column) -> Column:
    """Edge crosses the ray from the point towards +x (half-open in y)."""
    straddle = (e["ay"] > py) != (e["by"] > py)
    c = _cross(e, px, py)
    return straddle & F.when(e["by"] > e["ay"], c > 0).otherwise(c < 0)


def _on_edge(e: Column, px: Column, py: Column) -> Column:
    return (
        (_cross(e, px, py) == 0)
        & px.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
        & py.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"]))
    )


def _part_odd(part: Column, px: Column, py: Column) -> Column:
    crossings = F.aggregate(
        part, F.lit(0), lambda acc, ring: acc + F.size(F.filter(ring, lambda e: _ray_crosses(e, px, py)))
    )
    return crossings % 2 == 1


def _part_on_boundary(part: Column, px: Column, py: Column) -> Column:
    return F.exists(part, lambda ring: F.exists(ring, lambda e: _on_edge(e, px, py)))


def within(edges: Column, px: Column, py: Column) -> Column:
    """Point strictly inside some part: inside its shell, not in or on a hole."""
    return F.exists(edges, lambda part: _part_odd(part, px, py) & ~_part_on_boundary(part, px, py))


def intersects(edges: Column, px: Column, py: Column) -> Column:
    """Point inside or on the boundary of some part, not strictly inside a hole."""
    return F.exists(edges, lambda part: _part_odd(part, px, py) | _part_on_boundary(part, px, py))


def within_flat(parts: Column, px: Column, py: Column) -> Column:
    """``within`` over parts given as flat edge arrays (all rings of a part together)."""
    return F.exists(parts, lambda part: (F.size(F.filter(part, lambda e: _ray_crosses(e, px, py))) % 2 == 1)
                    & ~F.exists(part, lambda e: _on_edge(e, px, py)))


def intersects_flat(parts: Column, px: Column, py: Column) -> Column:
    """``intersects`` over parts given as flat edge arrays."""
    return F.exists(parts, lambda part: (F.size(F.filter(part, lambda e: _ray_crosses(e, px, py))) % 2 == 1)
                    | F.exists(part, lambda e: _on_edge(e, px, py)))


def edges_reaching(parts: Column, y_lo: Column, y_hi: Column, x_lo: Column) -> Column:
    """Per part, given as a flat edge array, the edges that touch the band [y_lo, y_hi] and reach x >= x_lo.

    For points in that band and right of ``x_lo`` these are the only edges the
    crossing count and the boundary test can involve.
    """
    return F.transform(parts, lambda part: F.filter(
        part,
        lambda e: (F.greatest(e["ay"], e["by"]) >= y_lo) & (F.least(e["ay"], e["by"]) <= y_hi)
        & (F.greatest(e["ax"], e["bx"]) >= x_lo),
    ))


FLAT_PREDICATES = {"within": within_flat, "intersects": intersects_flat}


def _ring_terms(ring: Column) -> Column:
    """Shoelace sums of one ring about its first vertex: struct<a2, qx, qy, x0, y0>.

    ``a2`` is twice the signed area; ``qx``/``qy`` are six times the signed
    first moments about the first vertex.  Using the first vertex as origin
    keeps the products small for metre coordinates.
    """
    x0 = ring[0]["x"]
    y0 = ring[0]["y"]

    def step(acc: Column, e: Column) -> Column:
        ax, ay, bx, by = e["ax"] - x0, e["ay"] - y0, e["bx"] - x0, e["by"] - y0
        c = ax * by - bx * ay
        return F.struct(
            (acc["a2"] + c).alias("a2"),
            (acc["qx"] + (ax + bx) * c).alias("qx"),
            (acc["qy"] + (ay + by) * c).alias("qy"),
        )

    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("qx"), F.lit(0.0).alias("qy"))
    s = F.aggregate(ring_edges(ring), zero, step)
    return F.struct(s["a2"].alias("a2"), s["qx"].alias("qx"), s["qy"].alias("qy"), x0.alias("x0"), y0.alias("y0"))


def area_and_moments(geometry: Column) -> Column:
    """``struct<area, mx, my>`` of a multipolygon, holes subtracted, any winding.

    ``area`` is the planar area; ``mx``/``my`` are the first moments of area,
    so the area-weighted centroid is ``(mx / area, my / area)``.
    """

    def ring_contribution(t: Column, sign: Column) -> Column:
        # sign: +1 for a shell, -1 for a hole, applied after orienting the ring.
        area = F.abs(t["a2"]) / 2
        a_signed = t["a2"] / 2
        mx = (t["qx"] / 6 + a_signed * t["x0"]) * F.signum(t["a2"])
        my = (t["qy"] / 6 + a_signed * t["y0"]) * F.signum(t["a2"])
        return F.struct((area * sign).alias("area"), (mx * sign).alias("mx"), (my * sign).alias("my"))

    def part_sum(part: Column) -> Column:
        rings = F.transform(part, lambda ring, i: ring_contribution(_ring_terms(ring), F.when(i == 0, 1.0).otherwise(-1.0)))
        zero = F.struct(F.lit(0.0).alias("area"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
        return F.aggregate(
            rings,
            zero,
            lambda acc, r: F.struct(
                (acc["area"] + r["area"]).alias("area"), (acc["mx"] + r["mx"]).alias("mx"), (acc["my"] + r["my"]).alias("my")
            ),
        )

    zero = F.struct(F.lit(0.0).alias("area"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.aggregate(
        F.transform(geometry, part_sum),
        zero,
        lambda acc, p: F.struct(
            (acc["area"] + p["area"]).alias("area"), (acc["mx"] + p["mx"]).alias("mx"), (acc["my"] + p["my"]).alias("my")
        ),
    )


def bounding_box(geometry: Column) -> Column:
    """``struct<minx, miny, maxx, maxy>`` over all vertices of a multipolygon."""
    pts = F.flatten(F.flatten(geometry))
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("minx"), F.array_min(ys).alias("miny"), F.array_max(xs).alias("maxx"), F.array_max(ys).alias("maxy")
    )


def segment_distance(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Euclidean distance from a point to a segment (clamped projection)."""
    dx = bx - ax
    dy = by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide((px - ax) * dx + (py - ay) * dy, len2)))).otherwise(0.0)
    qx = ax + t * dx
    qy = ay + t * dy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))
