"""Ordinary least squares from sufficient statistics aggregated on Spark.

A fit needs only the row count, the column means and the centred cross-product
matrix of predictors and outcome.  Spark computes these in two aggregate passes
(means, then centred products), partial-aggregating on every task, so only a
(p+1) x (p+1) matrix reaches the driver, where a small solve finishes the fit.

Linearly dependent predictors are dropped left to right (intercept first):
a column is kept only if its variance left after the kept columns is a
non-negligible share of its raw second moment.  Dropped terms are reported
with null statistics and ignored when scoring.

The same statistics give fixed effects (one intercept per group) by
subtracting group sums, and k-fold cross-validation by subtracting each fold's
statistics from the total, so no model is refitted row by row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plotwise.functions.distributions import stars, t_two_sided

#: Share of a column's raw second moment below which it counts as dependent.
RANK_TOLERANCE = 1e-9


@dataclass
class Moments:
    """n, means and centred cross-products of columns (outcome last)."""

    n: int
    mean: np.ndarray
    cross: np.ndarray
    raw_diag: np.ndarray = field(default=None)

    def __post_init__(self):
        if self.raw_diag is None:
            self.raw_diag = np.diag(self.cross) + self.n * self.mean**2


def complete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with none of ``columns`` null."""
    return df.dropna(how="any", subset=columns)


def _pair_sums(vals: list[Column]) -> list[Column]:
    out = []
    for i in range(len(vals)):
        for j in range(i, len(vals)):
            out.append(F.sum(vals[i] * vals[j]))
    return out


def _unpack(row, p: int, offset: int = 0) -> np.ndarray:
    m = np.zeros((p, p))
    k = offset
    for i in range(p):
        for j in range(i, p):
            v = row[k]
            m[i, j] = m[j, i] = float(v) if v is not None else 0.0
            k += 1
    return m


def column_means(df: DataFrame, columns: list[str]) -> tuple[int, np.ndarray]:
    r = df.agg(F.count(F.lit(1)), *[F.avg(F.col(c).cast("double")) for c in columns]).first()
    n = int(r[0])
    return n, np.array([float(v) if v is not None else 0.0 for v in r[1:]])


def moments(df: DataFrame, columns: list[str]) -> Moments:
    """Moments of ``columns`` (outcome last) over rows complete in them."""
    df = complete(df, columns)
    n, mean = column_means(df, columns)
    vals = [F.col(c).cast("double") - F.lit(float(m)) for c, m in zip(columns, mean)]
    r = df.agg(*_pair_sums(vals)).first()
    return Moments(n, mean, _unpack(r, len(columns)))


def independent_columns(cross: np.ndarray, raw_diag: np.ndarray, tol: float = RANK_TOLERANCE) -> list[int]:
    """Indices kept by the left-to-right dependence check."""
    keep: list[int] = []
    for j in range(cross.shape[0]):
        ref = raw_diag[j]
        d = cross[j, j]
        if not (ref > 0) or not (d > tol * ref):
            continue
        if keep:
            ks = np.array(keep)
            a = cross[np.ix_(ks, ks)]
            b = cross[ks, j]
            scale = np.sqrt(np.diag(a))
            sol = np.linalg.solve(a / np.outer(scale, scale), b / scale) / scale
            d = d - b @ sol
        if d > tol * ref:
            keep.append(j)
    return keep


@dataclass
class OlsFit:
    names: list[str]
    n: int
    kept: list[int]
    beta: np.ndarray          # slope per name, nan when dropped
    intercept: float
    std_error: np.ndarray     # per name, nan when dropped
    intercept_se: float
    sse: float
    sst: float
    groups: int = 0           # number of group intercepts (fixed effects)

    @property
    def rank(self) -> int:
        return len(self.kept) + (self.groups if self.groups else 1)

    @property
    def df_resid(self) -> int:
        return self.n - self.rank

    @property
    def r2(self) -> float | None:
        return 1.0 - self.sse / self.sst if self.sst > 0 else None

    @property
    def adj_r2(self) -> float | None:
        r2 = self.r2
        if r2 is None or self.df_resid <= 0:
            return None
        return 1.0 - (1.0 - r2) * (self.n - 1) / self.df_resid

    @property
    def sigma(self) -> float | None:
        return math.sqrt(max(self.sse, 0.0) / self.df_resid) if self.df_resid > 0 else None

    @property
    def f_stat(self) -> float | None:
        r2 = self.r2
        df1 = self.rank - 1
        if r2 is None or df1 <= 0 or self.df_resid <= 0 or r2 >= 1.0:
            return None
        return (r2 / df1) / ((1.0 - r2) / self.df_resid)

    def coefficients(self) -> list[tuple[str, float | None, float | None, float | None, float | None]]:
        """(term, estimate, std_error, t, p) with the intercept first."""
        rows = []
        df = self.df_resid

        def term(name, est, se):
            if est is None or (isinstance(est, float) and math.isnan(est)):
                return (name, None, None, None, None)
            se_v = None if se is None or math.isnan(se) else float(se)
            t = float(est) / se_v if se_v else None
            p = t_two_sided(t, df) if t is not None else None
            return (name, float(est), se_v, t, None if p is None else float(p))

        if not self.groups:
            rows.append(term("intercept", self.intercept, self.intercept_se))
        for i, name in enumerate(self.names):
            rows.append(term(name, self.beta[i], self.std_error[i]))
        return rows

    def prediction(self, columns: dict[str, Column] | None = None, intercept: Column | None = None) -> Column:
        """Linear score as a column: intercept + sum of kept slopes times values.

        Null for a model that had no rows to fit.
        """
        own = F.lit(None).cast("double") if math.isnan(self.intercept) else F.lit(float(self.intercept))
        expr = intercept if intercept is not None else own
        for i in self.kept:
            c = columns[self.names[i]] if columns and self.names[i] in columns else F.col(self.names[i])
            expr = expr + c.cast("double") * F.lit(float(self.beta[i]))
        return expr


def solve(m: Moments, names: list[str], groups: int = 0, raw_diag: np.ndarray | None = None,
          tol: float = RANK_TOLERANCE) -> OlsFit:
    """Fit from moments whose last column is the outcome."""
    p = len(names)
    cx = m.cross[:p, :p]
    cy = m.cross[:p, p]
    syy = m.cross[p, p]
    ref = (raw_diag if raw_diag is not None else m.raw_diag)[:p]
    kept = independent_columns(cx, ref, tol) if m.n > 0 else []
    beta = np.full(p, np.nan)
    se = np.full(p, np.nan)
    if kept:
        ks = np.array(kept)
        a = cx[np.ix_(ks, ks)]
        scale = np.sqrt(np.diag(a))
        inv = np.linalg.inv(a / np.outer(scale, scale)) / np.outer(scale, scale)
        b = inv @ cy[ks]
        beta[ks] = b
        sse = float(syy - b @ cy[ks])
    else:
        inv = np.zeros((0, 0))
        b = np.zeros(0)
        sse = float(syy)
    rank = len(kept) + (groups if groups else 1)
    dfr = m.n - rank
    sigma2 = sse / dfr if dfr > 0 else float("nan")
    if kept:
        se[np.array(kept)] = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0.0))
    xbar = m.mean[:p]
    intercept = float(m.mean[p] - (b @ xbar[np.array(kept)] if kept else 0.0)) if m.n > 0 else float("nan")
    if kept and m.n > 0:
        xk = xbar[np.array(kept)]
        ivar = sigma2 * (1.0 / m.n + xk @ inv @ xk)
    else:
        ivar = sigma2 / m.n if m.n > 0 else float("nan")
    return OlsFit(list(names), m.n, kept, beta, intercept, se, math.sqrt(ivar) if ivar >= 0 else float("nan"),
                  max(sse, 0.0), float(syy), groups)


def fit(df: DataFrame, outcome: str, predictors: list[str], tol: float = RANK_TOLERANCE) -> OlsFit:
    """OLS of ``outcome`` on ``predictors`` with an intercept, on complete rows."""
    predictors = list(dict.fromkeys(predictors))
    return solve(moments(df, predictors + [outcome]), predictors, tol=tol)


_COEF_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])


def coefficient_table(spark: SparkSession, model: OlsFit, with_stars: bool = False) -> DataFrame:
    rows = model.coefficients()
    if with_stars:
        schema = T.StructType(_COEF_SCHEMA.fields + [T.StructField("stars", T.StringType())])
        return spark.createDataFrame([(*r, stars(r[4])) for r in rows], schema)
    return spark.createDataFrame(rows, _COEF_SCHEMA)


def fit_statistics_table(spark: SparkSession, model: OlsFit) -> DataFrame:
    schema = "n bigint, rank int, r2 double, adj_r2 double, sigma double, f_stat double, df1 int, df2 bigint"
    row = (model.n, model.rank, model.r2, model.adj_r2, model.sigma, model.f_stat, model.rank - 1, model.df_resid)
    return spark.createDataFrame([row], schema)


# ----------------------------------------------------------------------------
# fixed effects: one intercept per group
# ----------------------------------------------------------------------------

@dataclass
class FixedEffectsFit:
    model: OlsFit
    intercepts: DataFrame     # (group, intercept)
    group: str


def fit_fixed_effects(df: DataFrame, outcome: str, predictors: list[str], group: str,
                      tol: float = RANK_TOLERANCE) -> FixedEffectsFit:
    """Slopes from within-group variation; one intercept per group.

    The within cross-products are the total ones minus, for each group, its
    size times the outer product of its mean deviation, so no row is joined
    to its group.  A column that is (nearly) constant within every group is
    dropped, measured against its raw second moment before demeaning.
    """
    predictors = list(dict.fromkeys(predictors))
    cols = predictors + [outcome]
    df = complete(df, cols + [group])
    n, mean = column_means(df, cols)
    dev = {c: F.col(c).cast("double") - F.lit(float(m)) for c, m in zip(cols, mean)}
    total = df.agg(*_pair_sums([dev[c] for c in cols])).first()
    q = _unpack(total, len(cols))
    sums = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(dev[c]).alias(f"_s{i}") for i, c in enumerate(cols)])
    s = [F.col(f"_s{i}") for i in range(len(cols))]
    between = sums.agg(F.count(F.lit(1)), *[F.sum(s[i] * s[j] / F.col("_n")) for i in range(len(cols)) for j in range(i, len(cols))]).first()
    groups = int(between[0])
    b = _unpack(between, len(cols), offset=1)
    within = Moments(n, mean, q - b, raw_diag=np.diag(q) + n * mean**2)
    model = solve(within, predictors, groups=groups, tol=tol)
    # group intercept: group mean outcome minus slopes times group mean predictors
    gmean = {c: F.lit(float(m)) + F.col(f"_s{i}") / F.col("_n") for i, (c, m) in enumerate(zip(cols, mean))}
    a = gmean[outcome]
    for i in model.kept:
        a = a - gmean[predictors[i]] * F.lit(float(model.beta[i]))
    intercepts = sums.select(group, a.alias("intercept"))
    return FixedEffectsFit(model, intercepts, group)


def predict_fixed_effects(df: DataFrame, fe: FixedEffectsFit, name: str = "predicted") -> DataFrame:
    """Score rows: their group's intercept plus slopes; null for an unseen group."""
    j = df.join(fe.intercepts.withColumnRenamed("intercept", "_a"), fe.group, "left")
    return j.withColumn(name, fe.model.prediction(intercept=F.col("_a"))).drop("_a")


# ----------------------------------------------------------------------------
# k-fold cross-validation from per-fold statistics
# ----------------------------------------------------------------------------

def kfold_fits(df: DataFrame, outcome: str, predictors: list[str], fold: str,
               tol: float = RANK_TOLERANCE) -> dict[int, OlsFit]:
    """One fit per fold on all other folds: total statistics minus the fold's."""
    predictors = list(dict.fromkeys(predictors))
    cols = predictors + [outcome]
    df = complete(df, cols)
    n, mean = column_means(df, cols)
    dev = [F.col(c).cast("double") - F.lit(float(m)) for c, m in zip(cols, mean)]
    per_fold = df.groupBy(fold).agg(F.count(F.lit(1)), *[F.sum(v) for v in dev], *_pair_sums(dev)).collect()
    p = len(cols)
    stats = {}
    for r in per_fold:
        cnt = int(r[1])
        sv = np.array([float(v) for v in r[2:2 + p]])
        qm = _unpack(r, p, offset=2 + p)
        stats[int(r[0])] = (cnt, sv, qm)
    tn = sum(v[0] for v in stats.values())
    ts = sum(v[1] for v in stats.values())
    tq = sum(v[2] for v in stats.values())
    fits = {}
    for f, (cnt, sv, qm) in stats.items():
        n_t = tn - cnt
        if n_t <= 0:
            continue
        s_t = ts - sv
        q_t = tq - qm
        m_t = s_t / n_t
        cross = q_t - np.outer(s_t, s_t) / n_t
        mom = Moments(n_t, mean + m_t, cross, raw_diag=np.diag(q_t) + n_t * mean**2 + 2 * mean * s_t)
        fits[f] = solve(mom, predictors, tol=tol)
    return fits
