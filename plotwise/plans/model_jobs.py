"""Model jobs on home attributes: OLS tables, fixed effects, scoring, errors,
trend lines, correlations and the spatial autocorrelation of prices."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotwise.functions.distributions import t_quantile, t_two_sided
from plotwise.operators import homes as H
from plotwise.operators import regression as REG
from plotwise.operators import spatial_stats as S
from plotwise.plans.features import BASELINE_PREDICTORS, features
from plotwise.plans.workload import Workload, home_tracts
from plotwise.session import materialize, output_path
from plotwise.sources import sinks

#: Predictors of the attribute-only price model.
ATTRIBUTE_PREDICTORS = ["quality_code", "total_finished_sf", "mainfloor_sf", "age", "nbr_rooms_nobath", "section_num"]

#: Predictors of the screening model (home attributes plus tract density and income).
SCREENING_PREDICTORS = ["quality_code", "total_finished_sf", "mainfloor_sf", "age", "pop_den", "med_inc"]

_RAW = ["quality_code", "total_finished_sf", "mainfloor_sf", "built_year", "nbr_rooms_nobath", "section_num"]


def _attribute_rows(w: Workload, located: bool = False) -> DataFrame:
    h = (w.located if located else w.homes)("price", "to_predict", *_RAW)
    h = h.filter((F.col("to_predict") == 0) & F.col("price").isNotNull())
    return h.withColumn("age", H.age())


def attribute_model(spark: SparkSession, folder: str) -> REG.OlsFit:
    return REG.fit(_attribute_rows(Workload(spark, folder)), "price", ATTRIBUTE_PREDICTORS)


def ols_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """OLS of price on home attributes: term, estimate, standard error, t and p."""
    return REG.coefficient_table(spark, attribute_model(spark, folder))


def ols_fit_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """n, rank, R^2, adjusted R^2, residual SE, F and degrees of freedom of that model."""
    return REG.fit_statistics_table(spark, attribute_model(spark, folder))


def _rows_in_tracts(w: Workload) -> DataFrame:
    rows = w.located("price", "to_predict", *_RAW).filter((F.col("to_predict") == 0) & F.col("price").isNotNull())
    return home_tracts(w, rows.withColumn("age", H.age())).filter(F.col("geoid").isNotNull())


def ols_fixed_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares with one intercept per tract: slope rows and 'tract:<geoid>' rows."""
    w = Workload(spark, folder)
    fe = REG.fit_fixed_effects(_rows_in_tracts(w), "price", ATTRIBUTE_PREDICTORS, "geoid")
    slopes = spark.createDataFrame(
        [(n, None if math.isnan(b) else float(b)) for n, b in zip(fe.model.names, fe.model.beta)], "term string, estimate double"
    )
    ints = fe.intercepts.select(F.concat(F.lit("tract:"), F.col("geoid")).alias("term"), F.col("intercept").alias("estimate"))
    return slopes.unionByName(ints)


def group_effect_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per tract: mean price beside the mean fitted value of a tract-intercept-only model."""
    w = Workload(spark, folder)
    rows = _rows_in_tracts(w)
    fe = REG.fit_fixed_effects(rows, "price", [], "geoid")
    fitted = REG.predict_fixed_effects(rows, fe, "fitted")
    return fitted.groupBy("geoid").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"), F.avg("fitted").alias("mean_fitted")
    )


#: Model terms that are computed from other columns: the columns and the value.
_DERIVED = {
    "age": (["built_year"], H.age),
    "total_bath": (["nbr_full_baths", "nbr_three_qtr_baths", "nbr_half_baths"], H.total_bath),
}


def predict_rows(spark: SparkSession, folder: str, coefficients: DataFrame | None = None) -> DataFrame:
    """Every current home scored with a coefficient table (term, estimate).

    The default is the attribute model's.  Terms without an estimate are ignored; a table
    with ``tract:<geoid>`` terms gives each home its tract's intercept, and null where
    there is none.
    """
    w = Workload(spark, folder)
    table = ols_coefficients(spark, folder) if coefficients is None else coefficients
    table = table.select("term", "estimate").filter(F.col("estimate").isNotNull())
    of_tract = F.col("term").startswith("tract:")
    terms = {r["term"]: r["estimate"] for r in table.filter(~of_tract).collect()}
    tracts = table.filter(of_tract).select(F.substring_index("term", ":", -1).alias("geoid"), F.col("estimate").alias("_tract"))
    by_tract = not tracts.isEmpty()
    names = [t for t in terms if t != "intercept"]
    raw = [c for t in names for c in (_DERIVED[t][0] if t in _DERIVED else [t])]
    h = w.homes(*raw, *(["x", "y"] if by_tract else ["to_predict"]))
    h = h.withColumns({t: _DERIVED[t][1]() for t in names if t in _DERIVED})
    known = bool(terms) or by_tract
    score = F.lit(float(terms.get("intercept", 0.0))) if known else F.lit(None).cast("double")
    if by_tract:
        h = home_tracts(w, h).join(F.broadcast(tracts), "geoid", "left")
        score = score + F.col("_tract")
    for t in names:
        score = score + F.col(t).cast("double") * F.lit(float(terms[t]))
    return h.select("musa_id", score.alias("predicted"))


def prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the attribute model on labelled homes, by observed and by predicted value."""
    w = Workload(spark, folder)
    lab = w.homes("price", "to_predict").filter((F.col("to_predict") == 0) & F.col("price").isNotNull())
    rows = lab.select("musa_id", "price").join(predict_rows(spark, folder), "musa_id")
    err = F.col("predicted") - F.col("price")
    return rows.select(
        "musa_id", "price", "predicted", err.alias("error"), F.abs(err).alias("abs_error"),
        F.when(F.col("price") != 0, F.try_divide(F.abs(err), F.col("price"))).alias("ape_observed"),
        F.when(F.col("predicted") != 0, F.try_divide(F.abs(err), F.col("predicted"))).alias("ape_predicted"),
    )


def holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """n, mean absolute error and mean absolute percentage error (a fraction)."""
    e = prediction_errors(spark, folder)
    return e.agg(F.count("abs_error").alias("n"), F.avg("abs_error").alias("mae"), F.avg("ape_observed").alias("mape"))


def write_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the homes marked to be predicted, written as CSV (musa_id,price)."""
    w = Workload(spark, folder)
    todo = w.homes("to_predict").filter(F.col("to_predict") == 1).select("musa_id")
    rows = todo.join(predict_rows(spark, folder), "musa_id").select("musa_id", F.col("predicted").alias("price"))
    return sinks.write_csv(rows, output_path(spark, "predictions"))


def screening_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Price on four home attributes and the tract's density and median income."""
    w = Workload(spark, folder)
    rows = home_tracts(w, w.labelled(*_RAW).withColumn("age", H.age()))
    rows = rows.join(F.broadcast(w.tract_attributes.select("geoid", "pop_den", "med_inc")), "geoid", "left")
    model = REG.fit(rows, "price", SCREENING_PREDICTORS)
    coef = [(t, e, s, p, model.n) for t, e, s, _, p in model.coefficients()]
    return spark.createDataFrame(coef, "term string, estimate double, std_error double, p_value double, n bigint")


def trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Simple regression of price on each baseline predictor with a 95% band on the slope."""
    f = features(spark, folder).filter((F.col("to_predict") == 0) & F.col("price").isNotNull())
    long = f.unpivot("price", [F.col(c).cast("double").alias(c) for c in BASELINE_PREDICTORS], "variable", "v")
    reg = {r["variable"]: r for r in S.simple_regressions(long, "variable", "v", "price").collect()}
    out = [(v, 0, None, None, None, None, None, None) for v in BASELINE_PREDICTORS if v not in reg]
    for r in reg.values():
        n = r["n"]
        if r["slope"] is None or n < 3:
            out.append((r["variable"], n, None, None, None, None, None, None))
            continue
        sse = max(r["_syy"] - r["_sxy"] ** 2 / r["_sxx"], 0.0)
        se = math.sqrt(sse / (n - 2)) / math.sqrt(r["_sxx"])
        t = t_quantile(0.975, n - 2)
        out.append((r["variable"], n, r["slope"], r["intercept"], r["r2"], se, r["slope"] - t * se, r["slope"] + t * se))
    schema = "variable string, n bigint, slope double, intercept double, r2 double, se_slope double, lower double, upper double"
    return spark.createDataFrame(out, schema)


def _correlations(spark: SparkSession, folder: str) -> list[tuple]:
    cols = ["price", *BASELINE_PREDICTORS]
    f = features(spark, folder).filter((F.col("to_predict") == 0))
    m = REG.moments(f, cols)
    c = m.cross
    out = []
    for i in range(len(cols)):
        for j in range(i):
            denom = c[i, i] * c[j, j]
            const = not (c[i, i] > 1e-12 * m.raw_diag[i]) or not (c[j, j] > 1e-12 * m.raw_diag[j])
            r = None if const or denom <= 0 else float(np.clip(c[i, j] / math.sqrt(denom), -1.0, 1.0))
            out.append((cols[i], cols[j], r, m.n))
    return out


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations (lower triangle) between price and the baseline predictors."""
    df = spark.createDataFrame(_correlations(spark, folder), "a string, b string, r double, n bigint")
    return df.select("a", "b", "r", F.bround("r", 1).alias("r_rounded"), "n")


def correlation_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Two-sided t-test p-value of each correlation and whether it is at most 0.05."""
    rows = []
    for a, b, r, n in _correlations(spark, folder):
        if r is None:
            p = None
        elif abs(r) >= 1.0:
            p = 0.0
        else:
            p = t_two_sided(r * math.sqrt((n - 2) / (1 - r * r)), n - 2)
        rows.append((a, b, r, p, None if p is None else p <= 0.05))
    return spark.createDataFrame(rows, "a string, b string, r double, p_value double, significant boolean")


def knn_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Directed graph from each located current home to its five nearest others."""
    return S.knn_graph(Workload(spark, folder).points, 5)


def spatial_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Row-standardised weights on the five-nearest-neighbour graph of the homes."""
    return S.row_standardised(knn_graph(spark, folder))


def _price_graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    lab = materialize(Workload(spark, folder).labelled().select("musa_id", "x", "y", F.col("price").alias("value")))
    weights = materialize(S.row_standardised(S.knn_graph(lab, 5)))
    return lab, weights


def spatial_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled home's price beside the weighted mean price of its five nearest."""
    values, weights = _price_graph(spark, folder)
    return S.spatial_lag(values, weights)


def morans_i(spark: SparkSession, folder: str) -> DataFrame:
    """Moran's I of labelled home prices on the row-standardised five-nearest graph."""
    values, weights = _price_graph(spark, folder)
    n, i = S.morans_i(values, weights)
    return spark.createDataFrame([(n, i)], "n bigint, moran_i double")


#: Price range of the exploration job (exclusive bounds).
EXPLORATION_RANGE = (0.0, 2_000_000.0)


def price_exploration_run(spark: SparkSession, folder: str) -> DataFrame:
    """Simple price trend lines against home attributes and nearest-school distance."""
    w = Workload(spark, folder)
    lo, hi = EXPLORATION_RANGE
    h = w.located("price", "quality_code", "total_finished_sf", "nbr_rooms_nobath", "built_year")
    h = h.filter((F.col("price") > lo) & (F.col("price") < hi)).withColumn("age", H.age())
    schools = lambda: w.schools.select("amenity_id", "x", "y")
    h = w.with_nearest_means(h, "schools", schools, [1], "_s").withColumnRenamed("_s1", "school_dist")
    variables = ["quality_code", "total_finished_sf", "nbr_rooms_nobath", "age", "school_dist"]
    long = h.unpivot(["musa_id", "price"], [F.col(c).cast("double").alias(c) for c in variables], "variable", "v")
    lines = S.simple_regressions(long, "variable", "v", "price").select("variable", "n", "slope", "intercept", "r2")
    names = spark.createDataFrame([(v,) for v in variables], "variable string")
    return F.broadcast(names).join(lines, "variable", "left").fillna(0, ["n"])
