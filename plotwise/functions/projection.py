"""Lambert conformal conic projection (two standard parallels) as column arithmetic.

Forward formulas follow Snyder, *Map Projections: A Working Manual* (1987),
equations 15-7 to 15-12, on an ellipsoid.  The per-row work is a handful of
trigonometric expressions, so it stays inside whole-stage code generation;
the constants n, F and rho0 are computed once on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LambertConic:
    """A two-parallel Lambert conformal conic on an ellipsoid, output in metres."""

    # Planar system of the home coordinates: GRS80 ellipsoid, standard
    # parallels 39.716667 and 40.783333, origin 39.333333 N 105.5 W,
    # false easting 914401.8289 m, false northing 304800.6096 m.
    semi_major: float = 6378137.0
    inverse_flattening: float = 298.257222101
    lat_1: float = 39.716667
    lat_2: float = 40.783333
    lat_0: float = 39.333333
    lon_0: float = -105.5
    false_easting: float = 914401.8289
    false_northing: float = 304800.6096

    @cached_property
    def e(self) -> float:
        f = 1.0 / self.inverse_flattening
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - self.e * self.e * s * s)

    def _t(self, phi: float) -> float:
        s = math.sin(phi)
        e = self.e
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

    @cached_property
    def constants(self) -> tuple[float, float, float]:
        """(n, a*F, rho0) of the cone."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat_1, self.lat_2, self.lat_0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        big_f = m1 / (n * t1**n)
        a_f = self.semi_major * big_f
        return n, a_f, a_f * t0**n

    def forward(self, lon_deg: float, lat_deg: float) -> tuple[float, float]:
        """Project one coordinate pair on the driver (used by tests and checks)."""
        n, a_f, rho0 = self.constants
        phi = math.radians(lat_deg)
        rho = a_f * self._t(phi) ** n
        theta = n * math.radians(lon_deg - self.lon_0)
        return (self.false_easting + rho * math.sin(theta), self.false_northing + rho0 - rho * math.cos(theta))

    def xy(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Projected (x, y) columns for longitude/latitude columns in degrees."""
        n, a_f, rho0 = self.constants
        e = self.e
        phi = F.radians(lat)
        s = F.sin(phi)
        t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - s * e) / (1 + s * e), F.lit(e / 2))
        rho = F.pow(t, F.lit(n)) * a_f
        theta = F.radians(lon - F.lit(self.lon_0)) * n
        x = F.sin(theta) * rho + self.false_easting
        y = F.lit(self.false_northing + rho0) - F.cos(theta) * rho
        return x, y

    def point(self, lon: Column, lat: Column) -> Column:
        """``struct<x, y>`` in metres; null when either input is null."""
        x, y = self.xy(lon, lat)
        return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(x.alias("x"), y.alias("y")))

    def multipolygon(self, geometry: Column) -> Column:
        """Project every vertex of an ``array<array<array<struct<x,y>>>>`` column."""

        def vertex(p: Column) -> Column:
            x, y = self.xy(p["x"], p["y"])
            return F.struct(x.alias("x"), y.alias("y"))

        return F.transform(geometry, lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)))


#: The projection of every degree-based layer of the workload.
HOME_PLANE = LambertConic()
