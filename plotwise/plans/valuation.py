"""Valuation jobs: split, fit, validate, compare and score the price models.

The labelled feature rows are split 75/25 within strata (heating, ac, tract)
by a seeded order; the split is checkpointed and reused by every job of the
session.  Models are fitted from aggregated moments; scoring applies the
coefficients as a column expression (and a join to group intercepts for the
fixed-effects model), so predictions are one pass over the rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotwise.operators import overlay as O
from plotwise.operators import ranking as R
from plotwise.operators import regression as REG
from plotwise.operators import spatial_stats as S
from plotwise.plans.features import BASELINE_PREDICTORS, features
from plotwise.plans.workload import Workload
from plotwise.session import materialize, output_path
from plotwise.sources import sinks

#: Seed of the training/holdout split.
SPLIT_SEED = 3939
#: Share of each stratum used for training.
TRAIN_SHARE = 0.75


def labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    f = features(spark, folder)
    return f.filter((F.col("to_predict") == 0) & F.col("price").isNotNull())


def split(spark: SparkSession, folder: str, strata: tuple[str, ...] = ("heating", "ac", "geoid"),
          rows: DataFrame | None = None, seed: int = SPLIT_SEED) -> DataFrame:
    """Labelled feature rows with ``stratum`` and ``is_train`` (checkpointed, reused)."""
    draw = lambda base: R.stratified_split(base, list(strata), "musa_id", TRAIN_SHARE, seed)
    if rows is not None:
        return materialize(draw(rows))
    name = f"split:{','.join(strata)}:{seed}"
    return Workload(spark, folder).prepared(name, lambda: draw(labelled_features(spark, folder)))


def errors(df: DataFrame, predicted: str = "predicted", price: str = "price") -> DataFrame:
    """Add error = predicted - price, abs_error and ape (by observed price; null at 0)."""
    err = F.col(predicted) - F.col(price)
    return df.withColumns({
        "error": err,
        "abs_error": F.abs(err),
        "ape": F.when(F.col(price) != 0, F.try_divide(F.abs(err), F.col(price))),
    })


@dataclass
class Holdout:
    model: REG.OlsFit
    rows: DataFrame        # holdout rows with predicted and errors


def baseline_holdout(spark: SparkSession, folder: str, predictors: list[str] | None = None) -> Holdout:
    predictors = predictors or BASELINE_PREDICTORS
    s = split(spark, folder)
    model = REG.fit(s.filter("is_train"), "price", predictors)
    hold = s.filter(~F.col("is_train")).withColumn("predicted", model.prediction())
    return Holdout(model, errors(hold))


def fixed_effects_holdout(spark: SparkSession, folder: str) -> Holdout:
    s = split(spark, folder)
    fe = REG.fit_fixed_effects(s.filter("is_train"), "price", BASELINE_PREDICTORS, "geoid")
    hold = REG.predict_fixed_effects(s.filter(~F.col("is_train")), fe)
    return Holdout(fe.model, errors(hold))


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout error per home of the baseline model fitted on the training part.

    Training and holdout memberships are written as a table beside the result.
    """
    s = split(spark, folder)
    sinks.write_table(s.select("musa_id", "stratum", "is_train"), output_path(spark, "split_membership"))
    h = baseline_holdout(spark, folder)
    return h.rows.select("musa_id", "price", "predicted", "error", "abs_error", "ape")


def model_metrics(rows: DataFrame, model: str) -> DataFrame:
    """(model, n, mae, mape) over rows with a prediction; price 0 skipped in mape."""
    scored = rows.filter(F.col("predicted").isNotNull())
    return scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae"), F.avg("ape").alias("mape")
    ).select(F.lit(model).alias("model"), "n", "mae", "mape")


def fixed_effects_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout MAE and MAPE of the baseline model and of one intercept per tract."""
    b = model_metrics(baseline_holdout(spark, folder).rows, "baseline")
    fe = model_metrics(fixed_effects_holdout(spark, folder).rows, "fixed_effects")
    return b.unionByName(fe)


def compare_models_long(spark: SparkSession, folder: str) -> DataFrame:
    """fixed_effects_comparison as one row per (model, metric)."""
    wide = fixed_effects_comparison(spark, folder)
    return wide.unpivot("model", ["mae", "mape"], "metric", "value")


def _zone_errors(rows: DataFrame, index: O.ZoneIndex, zones: DataFrame, name: str, with_price: bool) -> DataFrame:
    """Per zone name: n, mae, mape, mape_pct (and mean_price); empty zones kept."""
    scored = rows.filter(F.col("predicted").isNotNull()).select("musa_id", "x", "y", "price", "abs_error", "ape")
    m = O.match(scored, index, "intersects", out="_z")
    per = m.select("musa_id", "price", "abs_error", "ape", F.explode(O.distinct_values("_z", name)).alias(name))
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae"), F.avg("ape").alias("mape")]
    if with_price:
        aggs.append(F.avg("price").alias("mean_price"))
    g = per.groupBy(name).agg(*aggs)
    names = zones.select(name).distinct()
    out = names.join(g, name, "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    cols = [name, "n", "mae", "mape", (F.col("mape") * 100).alias("mape_pct")]
    if with_price:
        cols.append("mean_price")
    return out.select(*cols)


def error_by_tract(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout MAE, MAPE and mean price per tract (homes in or on it); empty tracts kept."""
    w = Workload(spark, folder)
    return _zone_errors(baseline_holdout(spark, folder).rows, w.tract_index, w.tract_shapes, "geoid", True)


def error_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout MAE and MAPE per town name (homes in or on it, once per name)."""
    w = Workload(spark, folder)
    return _zone_errors(baseline_holdout(spark, folder).rows, w.town_index, w.municipalities, "zonedesc", False)


def error_by_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout MAE and MAPE per neighbourhood placemark; empty ones kept."""
    w = Workload(spark, folder)
    return _zone_errors(baseline_holdout(spark, folder).rows, w.neighbourhood_index, w.neighbourhoods, "name", False)


def error_by_zone_long(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout MAE and MAPE of every tract, town and neighbourhood in one long table."""
    kinds = {
        "tract": error_by_tract(spark, folder).withColumnRenamed("geoid", "zone"),
        "town": error_by_municipality(spark, folder).withColumnRenamed("zonedesc", "zone"),
        "neighbourhood": error_by_neighbourhood(spark, folder).withColumnRenamed("name", "zone"),
    }
    parts = [df.select(F.lit(kind).alias("zone_kind"), "zone", "n", "mae", "mape") for kind, df in kinds.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def observed_on_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, the least-squares line of observed on predicted price over the holdout homes."""
    holdouts = {"baseline": baseline_holdout(spark, folder), "fixed_effects": fixed_effects_holdout(spark, folder)}
    rows = [h.rows.select(F.lit(model).alias("model"), "predicted", "price") for model, h in holdouts.items()]
    lines = S.simple_regressions(rows[0].unionByName(rows[1]), "model", "predicted", "price")
    names = spark.createDataFrame([(m,) for m in holdouts], "model string")
    lines = lines.select("model", "n", "slope", "intercept", "r2")
    return F.broadcast(names).join(lines, "model", "left").fillna(0, ["n"])


#: Median tract income separating high- from low-income context (strictly above is high).
INCOME_CUT = 40450.0


def error_by_income_context(spark: SparkSession, folder: str) -> DataFrame:
    """MAPE of each model in high- and low-income tracts (tract boundary included)."""
    w = Workload(spark, folder)
    ctx = w.tract_attributes.select(
        "geoid", F.when(F.col("med_inc") > INCOME_CUT, "high").when(F.col("med_inc") <= INCOME_CUT, "low").alias("income_context")
    )
    parts = []
    for model, h in (("baseline", baseline_holdout(spark, folder)), ("fixed_effects", fixed_effects_holdout(spark, folder))):
        scored = h.rows.filter(F.col("predicted").isNotNull()).select("musa_id", "x", "y", "ape")
        m = O.explode_matches(O.match(scored, w.tract_index, "intersects", out="_t"), ["geoid"], "_t", keep_unmatched=False)
        parts.append(m.join(F.broadcast(ctx), "geoid").withColumn("model", F.lit(model)))
    rows = parts[0].unionByName(parts[1])
    g = rows.groupBy("model").agg(
        F.avg(F.when(F.col("income_context") == "high", F.col("ape"))).alias("mape_high"),
        F.avg(F.when(F.col("income_context") == "low", F.col("ape"))).alias("mape_low"),
    )
    models = spark.createDataFrame([("baseline",), ("fixed_effects",)], "model string")
    return models.join(g, "model", "left")


def kfold_cv(spark: SparkSession, folder: str, folds: int = 100) -> DataFrame:
    """k-fold cross-validation of the baseline model on the complete training rows.

    Folds are dealt round-robin in price order.  Each fold's model comes from
    the total moments minus the fold's own, then one scoring pass computes
    RMSE, MAE and squared correlation per fold; fold 0 holds their means.
    """
    train = REG.complete(split(spark, folder).filter("is_train"), BASELINE_PREDICTORS + ["price"])
    dealt = materialize(R.balanced_folds(train.select("musa_id", "price", *BASELINE_PREDICTORS), "price", "musa_id", folds))
    fits = REG.kfold_fits(dealt, "price", BASELINE_PREDICTORS, "fold")
    coef_rows = []
    for f, m in fits.items():
        coef_rows.append((f, m.intercept, *[float(b) if i in m.kept else 0.0 for i, b in enumerate(m.beta)]))
    schema = "fold int, _b0 double, " + ", ".join(f"_b{i + 1} double" for i in range(len(BASELINE_PREDICTORS)))
    coefs = spark.createDataFrame(coef_rows, schema)
    pred: Column = F.col("_b0")
    for i, name in enumerate(BASELINE_PREDICTORS):
        pred = pred + F.col(f"_b{i + 1}") * F.col(name).cast("double")
    scored = dealt.join(F.broadcast(coefs), "fold").withColumn("predicted", pred)
    per = scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("predicted") - F.col("price")) ** 2)).alias("rmse"),
        F.pow(F.corr("predicted", "price"), 2).alias("r2"),
        F.avg(F.abs(F.col("predicted") - F.col("price"))).alias("mae"),
    )
    per = materialize(per.select(F.col("fold").cast("int"), F.col("n").cast("long"), "rmse", "r2", "mae"))
    mean = per.agg(F.lit(0).alias("fold"), F.sum("n").cast("long").alias("n"), F.avg("rmse").alias("rmse"),
                   F.avg("r2").alias("r2"), F.avg("mae").alias("mae"))
    return per.unionByName(mean)


#: Bins of the distribution of fold errors.
ERROR_BINS = 30


def cv_error_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How the cross-validation folds' mean absolute errors spread over 30 equal bins.

    A value on an inner bound belongs to the lower bin.
    """
    maes = [r["mae"] for r in kfold_cv(spark, folder).filter("fold > 0 and mae is not null").collect()]
    low, high = (min(maes), max(maes)) if maes else (None, None)
    bounds = [None if low is None else low + (high - low) * i / ERROR_BINS for i in range(ERROR_BINS)] + [high]
    counts = [0] * ERROR_BINS
    for mae in maes:
        counts[next(i for i in range(ERROR_BINS) if mae <= bounds[i + 1])] += 1
    rows = [(i + 1, bounds[i], bounds[i + 1], counts[i]) for i in range(ERROR_BINS)]
    return spark.createDataFrame(rows, "bin int, lower double, upper double, folds bigint")


def baseline_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient table of the baseline model on all complete labelled rows.

    The coefficient and fit-statistics tables are also written as Parquet.
    """
    rows = labelled_features(spark, folder)
    model = REG.fit(rows, "price", BASELINE_PREDICTORS)
    coef = REG.coefficient_table(spark, model, with_stars=True)
    sinks.write_table(REG.fit_statistics_table(spark, model), output_path(spark, "baseline_fit_statistics"))
    return sinks.write_table(coef, output_path(spark, "baseline_coefficients"))


#: Median income separating the two income-split models (at least this is 'high').
SPLIT_INCOME = 45000.0


def income_split_models(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline model fitted separately in low- and high-income tracts."""
    rows = REG.complete(labelled_features(spark, folder), BASELINE_PREDICTORS + ["price"])
    out = []
    for group, cond in (("low", F.col("med_inc") < SPLIT_INCOME), ("high", F.col("med_inc") >= SPLIT_INCOME)):
        m = REG.fit(rows.filter(cond), "price", BASELINE_PREDICTORS)
        for term, est, *_ in m.coefficients():
            out.append((group, term, est, m.n))
    return spark.createDataFrame(out, "income_group string, term string, estimate double, n bigint")


def _score_homes(spark: SparkSession, folder: str, model: REG.OlsFit, feats: DataFrame) -> DataFrame:
    """(musa_id, price) for every current home marked to be predicted."""
    w = Workload(spark, folder)
    targets = w.homes("to_predict").filter(F.col("to_predict") == 1).select("musa_id")
    scored = feats.select("musa_id", model.prediction().alias("price"))
    return targets.join(scored, "musa_id", "left")


def score_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the baseline model on the training split and score the unlabelled homes.

    Writes the predictions as CSV (header musa_id,price) and a stacked table of
    holdout and scored rows with quintile classes of the prediction; returns
    the rows written to the CSV.
    """
    h = baseline_holdout(spark, folder)
    preds = _score_homes(spark, folder, h.model, features(spark, folder))
    written = sinks.write_csv(preds, output_path(spark, "predictions"))
    sinks.write_table(_stacked_classes(spark, folder, h, written), output_path(spark, "scored_and_holdout"))
    return written


def _stacked_classes(spark: SparkSession, folder: str, h: Holdout, scores: DataFrame) -> DataFrame:
    """Holdout and scored homes with five equal-count classes of the prediction."""
    prices = Workload(spark, folder).homes("price", "to_predict").filter(F.col("to_predict") == 1).select("musa_id", "price")
    scored = prices.join(scores.select("musa_id", F.col("price").alias("predicted")), "musa_id", "left")
    columns = ["musa_id", "part", "price", "predicted"]
    stacked = h.rows.withColumn("part", F.lit("holdout")).select(*columns).unionByName(
        scored.withColumn("part", F.lit("scored")).select(*columns))
    return R.quantile_classes(stacked, "predicted", "musa_id", 5, "price_class")


def score_stacked_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout and newly scored homes with quintile classes of the predicted price."""
    h = baseline_holdout(spark, folder)
    return _stacked_classes(spark, folder, h, _score_homes(spark, folder, h.model, features(spark, folder)))


def batch_predictors(w: Workload) -> tuple[list[str], dict[str, Column]]:
    """Batch model: baseline without ac, heating and d6; with white_pop, pop_den
    and the seventh to ninth towns (by muni_id) as dummies."""
    extra = w.town_names[6:9]
    cols = {f"t{i + 7}": F.array_contains("towns", n).cast("int") for i, n in enumerate(extra)}
    preds = [p for p in BASELINE_PREDICTORS if p not in ("ac", "heating", "d6")] + ["white_pop", "pop_den", *cols]
    return preds, cols


def batch_valuation_run(spark: SparkSession, folder: str) -> DataFrame:
    """The batch scoring run: 24-predictor model on a heating/ac split, predictions
    written as CSV, holdout errors by neighbourhood and town, model tables."""
    w = Workload(spark, folder)
    preds, extra = batch_predictors(w)
    feats = features(spark, folder).withColumns({"ac": F.when(F.col("ac") != 0, F.col("ac")),
                                                 "heating": F.when(F.col("heating") != 0, F.col("heating")), **extra})
    labelled = feats.filter((F.col("to_predict") == 0) & F.col("price").isNotNull())
    s = split(spark, folder, ("heating", "ac"), rows=labelled)
    model = REG.fit(s.filter("is_train"), "price", preds)
    written = sinks.write_csv(_score_homes(spark, folder, model, feats), output_path(spark, "batch_predictions"))
    hold = errors(s.filter(~F.col("is_train")).withColumn("predicted", model.prediction()))
    sinks.write_table(_zone_errors(hold, w.neighbourhood_index, w.neighbourhoods, "name", False),
                      output_path(spark, "batch_error_by_neighbourhood"))
    sinks.write_table(_zone_errors(hold, w.town_index, w.municipalities, "zonedesc", False),
                      output_path(spark, "batch_error_by_municipality"))
    sinks.write_table(REG.coefficient_table(spark, model, True), output_path(spark, "batch_coefficients"))
    sinks.write_table(REG.fit_statistics_table(spark, model), output_path(spark, "batch_fit_statistics"))
    return written


# ----------------------------------------------------------------------------
# spatial diagnostics of the holdout errors
# ----------------------------------------------------------------------------

def _error_graph(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    scored = materialize(rows.filter(F.col("predicted").isNotNull()).select("musa_id", "x", "y", F.col("error").alias("value")))
    weights = materialize(S.row_standardised(S.knn_graph(scored, 5)))
    return scored, weights


def morans_i_permutation(spark: SparkSession, folder: str, nsim: int = 999, seed: int = 2021) -> DataFrame:
    """Permutation test of Moran's I of the baseline holdout errors.

    sim 0 holds the observed statistic; sims 1..nsim the permuted ones; every
    row carries the pseudo p-value (1 + #permuted >= observed) / (nsim + 1), null when
    there is nothing to test.
    """
    values, weights = _error_graph(baseline_holdout(spark, folder).rows)
    _, observed = S.morans_i(values, weights)
    perm = materialize(S.permuted_morans_i(values, weights, nsim, seed))
    hits = perm.filter(F.col("moran_i") >= F.lit(observed)).count()
    p = None if observed is None else (1 + hits) / (nsim + 1)
    obs = spark.createDataFrame([(0, observed)], "sim int, moran_i double")
    return obs.unionByName(perm).withColumn("p_value", F.lit(p).cast("double"))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the permuted Moran's I values in right-closed 0.01 bins on [-1, 1]."""
    perm = morans_i_permutation(spark, folder).filter(F.col("sim") > 0)
    return S.right_closed_histogram(perm, "moran_i", -1.0, 0.01)


def lagged_error_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: line of holdout error on the spatial lag of error (five nearest)."""
    parts = []
    for model, h in (("baseline", baseline_holdout(spark, folder)), ("fixed_effects", fixed_effects_holdout(spark, folder))):
        values, weights = _error_graph(h.rows)
        lag = S.spatial_lag(values, weights)
        parts.append(lag.withColumn("model", F.lit(model)))
    rows = parts[0].unionByName(parts[1])
    reg = S.simple_regressions(rows, "model", "lag", "value")
    return reg.select("model", "n", "slope", "intercept", "r2")


def morans_i_randomisation(spark: SparkSession, folder: str) -> DataFrame:
    """Moran's I of the baseline holdout errors with its expectation, variance,
    z-score and two-sided normal p-value under randomisation."""
    values, weights = _error_graph(baseline_holdout(spark, folder).rows)
    r = S.morans_i_randomisation(values, weights)
    z = r["z"]
    p = None if z is None else math.erfc(abs(z) / math.sqrt(2.0))
    row = (r["n"], r["moran_i"], r["expected"], r["variance"], z, p)
    return spark.createDataFrame([row], "n bigint, moran_i double, expected double, variance double, z double, p_value double")
