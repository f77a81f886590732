"""Kernel density grid against a direct evaluation of the formula."""
import math

import numpy as np

from plotwise.operators import density as D


def _quartiles(v):
    s = np.sort(v)
    out = []
    for p in (0.25, 0.75):
        h = (len(s) - 1) * p
        lo = int(math.floor(h))
        hi = min(lo + 1, len(s) - 1)
        out.append(s[lo] + (h - lo) * (s[hi] - s[lo]))
    return out


def _direct(xs, ys, nodes):
    xs, ys = np.asarray(xs), np.asarray(ys)
    n = len(xs)

    def h(v):
        q25, q75 = _quartiles(v)
        sd = np.std(v, ddof=1)
        spread = min(sd, (q75 - q25) / 1.34)
        spread = spread if spread > 0 else sd
        return 1.06 * spread * n ** -0.2

    hx, hy = h(xs), h(ys)
    gx = np.linspace(xs.min(), xs.max(), nodes)
    gy = np.linspace(ys.min(), ys.max(), nodes)
    phi = lambda z: np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    ax = phi((gx[:, None] - xs[None, :]) / hx)
    ay = phi((gy[:, None] - ys[None, :]) / hy)
    return ax @ ay.T / (n * hx * hy), gx, gy


def test_density_matches_direct_sum(spark):
    rnd = np.random.default_rng(4)
    a = np.concatenate([rnd.normal(1000, 50, 40), rnd.normal(3000, 400, 30)])
    b = np.concatenate([rnd.normal(500, 80, 40), rnd.normal(-200, 100, 30)])
    rows = [("a", float(x), float(y)) for x, y in zip(a, b)]
    rows += [("a", 1000.0, 500.0)] * 5          # repeated location
    rows += [("a", None, 3.0)]                   # no coordinate: ignored
    rows += [("flat", 5.0, 5.0), ("flat", 5.0, 5.0)]  # no spread: null densities
    df = spark.createDataFrame(rows, "layer string, x double, y double")
    got = D.kernel_density_grid(df, "layer", nodes=12, levels=4).collect()
    xs = [r[1] for r in rows if r[0] == "a" and r[1] is not None]
    ys = [r[2] for r in rows if r[0] == "a" and r[1] is not None]
    want, gx, gy = _direct(xs, ys, 12)
    a_rows = [r for r in got if r["layer"] == "a"]
    assert len(a_rows) == 144
    for r in a_rows:
        assert math.isclose(r["x"], gx[r["ix"]], rel_tol=1e-12)
        assert math.isclose(r["y"], gy[r["iy"]], rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(r["density"], want[r["ix"], r["iy"]], rel_tol=1e-9, abs_tol=1e-300)
    lo, hi = want.min(), want.max()
    for r in a_rows:
        band = min(4, int(math.floor((want[r["ix"], r["iy"]] - lo) / (hi - lo) * 4)) + 1)
        assert r["level"] == band
    flat = [r for r in got if r["layer"] == "flat"]
    assert len(flat) == 144 and all(r["density"] is None and r["level"] is None for r in flat)
