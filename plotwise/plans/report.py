"""Jobs that judge and explain the valuation: the full report, rival models,
comparable sales, assessors' ratios and clusters of errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotwise.operators import overlay as O
from plotwise.operators import proximity as P
from plotwise.operators import ranking as R
from plotwise.operators import regression as REG
from plotwise.operators import spatial_stats as S
from plotwise.plans import home_jobs, summaries, valuation
from plotwise.plans.features import BASELINE_PREDICTORS, baseline_features
from plotwise.plans.model_jobs import SCREENING_PREDICTORS
from plotwise.plans.workload import Workload
from plotwise.session import materialize, output_path
from plotwise.sources import sinks

#: Towns that the larger models add to the baseline's, as d7 to d9.
FURTHER_TOWNS = {"d7": "Pinecrest", "d8": "Stonebridge", "d9": "Wexley"}

_BATCH = [p for p in BASELINE_PREDICTORS if p not in ("ac", "heating", "d6")] + ["white_pop", "pop_den", *FURTHER_TOWNS]

#: Predictors of each price model.
SPECIFICATIONS = {
    "screening": SCREENING_PREDICTORS,
    "baseline": BASELINE_PREDICTORS,
    "batch": _BATCH,
    "draft": [*_BATCH, "ac", "heating"],
}


def compare_specifications(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and holdout errors of four price models on the same homes.

    Only homes complete in every predictor of every model take part, so the figures differ
    by the models alone.
    """
    used = sorted({p for predictors in SPECIFICATIONS.values() for p in predictors})
    towns = {name: F.array_contains("towns", town).cast("int") for name, town in FURTHER_TOWNS.items()}
    rows = valuation.split(spark, folder).withColumns(towns).select("price", "is_train", *used)
    rows = materialize(REG.complete(rows, used))
    found = []
    for model, predictors in SPECIFICATIONS.items():
        fit = REG.fit(rows.filter("is_train"), "price", predictors)
        errors = valuation.errors(rows.filter("not is_train").withColumn("predicted", fit.prediction()))
        n, mae, mape = errors.agg(F.count("*"), F.avg("abs_error"), F.avg("ape")).first()
        found.append((model, len(predictors), fit.n, fit.r2 if fit.n else None, fit.adj_r2, n, mae, mape))
    schema = "model string, n_predictors int, n_train bigint, r2 double, adj_r2 double, n_holdout bigint, mae double, mape double"
    return spark.createDataFrame(found, schema)


#: Sales that stand as evidence for one home.
COMPARABLES = 5


def comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """A value for each home to be scored from the price per area of its nearest sales.

    The sales taken for each home are also written, as a table of their own.
    """
    homes = materialize(Workload(spark, folder).homes("price", "to_predict", "total_finished_sf", "x", "y"))
    located = F.col("x").isNotNull() & F.col("y").isNotNull()
    sales = homes.filter((F.col("to_predict") == 0) & F.col("price").isNotNull() & located & (F.col("total_finished_sf") > 0))
    asked = homes.filter(F.col("to_predict") == 1)
    near = P.nearest(asked.filter(located), sales, COMPARABLES, "musa_id", "musa_id", names=("musa_id", "sale_id"))
    paid = sales.select(F.col("musa_id").alias("sale_id"), "price", (F.col("price") / F.col("total_finished_sf")).alias("_per_sf"))
    taken = materialize(near.join(paid, "sale_id"))
    sinks.write_table(taken.select("musa_id", "sale_id", "rank", "dist", "price"), output_path(spark, "comparable_sales"))
    per_sf = F.sort_array(F.collect_list("_per_sf"))
    middle = (F.get(per_sf, F.floor((F.size(per_sf) - 1) / 2).cast("int")) + F.get(per_sf, F.floor(F.size(per_sf) / 2).cast("int"))) / 2
    by_home = taken.groupBy("musa_id").agg(F.count("*").alias("n_sales"), F.max("dist").alias("max_dist"), middle.alias("price_sf"))
    value = F.when(F.col("total_finished_sf") != 0, F.col("price_sf") * F.col("total_finished_sf"))
    rows = asked.select("musa_id", "total_finished_sf").join(by_home, "musa_id", "left")
    return rows.select("musa_id", F.coalesce("n_sales", F.lit(0)).cast("bigint").alias("n_sales"), "max_dist", "price_sf", value.alias("est_value"))


#: Prices up to this are nominal transfers, not sales.
NOMINAL_PRICE = 10.0


def assessment_ratios(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Median ratio, dispersion (COD) and price-related differential (PRD) per group.

    ``rows`` has predicted, price and ``groups``, an array of (kind, name); ``groups`` lists
    all of them, and those without rows stay.  COD is the mean deviation from the median
    ratio in per cent of it; a PRD above 1 means that dear homes are valued too low.
    """
    rows = rows.select("price", "predicted", (F.col("predicted") / F.col("price")).alias("ratio"), F.explode("groups").alias("group"))
    rows = materialize(rows)
    median = R.exact_quantiles(rows, "ratio", [0.5], "group").select("group", F.col("quantile").alias("median_ratio"))
    found = rows.join(F.broadcast(median), "group").groupBy("group", "median_ratio").agg(
        F.count("*").alias("n"), F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))).alias("_spread"),
        F.avg("ratio").alias("_mean"), F.sum("predicted").alias("_predicted"), F.sum("price").alias("_price"),
    )
    cod = F.try_divide(F.col("_spread") * 100, F.col("median_ratio"))
    prd = F.try_divide("_mean", F.try_divide("_predicted", "_price"))
    out = groups.select("group").distinct().join(found, "group", "left")
    return out.select(
        F.col("group.kind").alias("group_kind"), F.col("group.name").alias("group_name"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "median_ratio", cod.alias("cod"), prd.alias("prd"),
    )


def ratio_study(spark: SparkSession, folder: str) -> DataFrame:
    """Whether holdout predictions value all price classes and towns at the same level."""
    w = Workload(spark, folder)
    rows = valuation.baseline_holdout(spark, folder).rows.filter((F.col("price") > NOMINAL_PRICE) & F.col("predicted").isNotNull())
    rows = R.quantile_classes(rows.select("musa_id", "x", "y", "price", "predicted"), "price", "musa_id", 5, "price_class")
    rows = O.match(rows, w.town_index, "intersects", out="_towns")
    group = lambda kind, name: F.struct(F.lit(kind).alias("kind"), name.cast("string").alias("name"))
    towns = F.transform(O.distinct_values("_towns", "zonedesc"), lambda t: group("town", t))
    own = F.array(group("all", F.lit("all")), group("price_class", F.col("price_class")))
    listed = w.municipalities.select(group("town", F.col("zonedesc")).alias("group"))
    fixed = spark.range(1).select(F.explode(F.array(group("all", F.lit("all")), *[group("price_class", F.lit(i)) for i in range(1, 6)])).alias("group"))
    return assessment_ratios(rows.withColumn("groups", F.concat(own, towns)), fixed.unionByName(listed))


#: Scores beyond this happen by chance in one of twenty homes.
SURPRISING = 1.96


def local_clusters(rows: DataFrame, k: int = 5) -> DataFrame:
    """Homes whose neighbours' mean error is beyond that of random other homes.

    ``rows`` has musa_id, x, y and error.  Returns musa_id, error, ``lag`` (the mean error of
    its ``k`` nearest others), ``score`` (lag against ``k`` homes drawn at random, in standard
    errors) and ``cluster``.
    """
    rows = materialize(rows.select("musa_id", "x", "y", "error"))
    n, mean = rows.agg(F.count("*"), F.avg("error")).first()
    # Errors less their mean: sums of squares keep their digits, and no score depends on it.
    e = F.col("error") - F.lit(mean).cast("double")
    squares = rows.agg(F.sum(e * e)).first()[0]
    near = S.knn_graph(rows, k).select(F.col("src").alias("_home"), F.col("dst").alias("musa_id"))
    lags = near.join(rows.select("musa_id", "error"), "musa_id").groupBy(F.col("_home").alias("musa_id")).agg(F.avg("error").alias("lag"))
    m = min(k, n - 1)
    others = -e / max(n - 1, 1)
    variance = (F.lit(squares).cast("double") - e * e - (n - 1) * others * others) / max(n - 2, 1)
    root = F.sqrt(F.greatest(variance, F.lit(0.0)) / max(m, 1) * (1 - m / max(n - 1, 1)))
    lag = F.col("lag") - F.lit(mean).cast("double")
    score = F.when((root > 0) & F.lit(n > 2), F.try_divide(lag - others, root))
    level = lambda v: F.when(v > 0, "high").otherwise("low")
    cluster = F.when(F.abs("score") <= SURPRISING, "none").when(F.col("score").isNotNull(), F.concat_ws("-", level(e), level(lag)))
    scored = rows.join(lags, "musa_id", "left").withColumn("score", score)
    return scored.select("musa_id", "error", "lag", "score", cluster.alias("cluster"))


def error_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout homes that are jointly valued too high or too low with their neighbours."""
    return local_clusters(valuation.baseline_holdout(spark, folder).rows.filter(F.col("predicted").isNotNull()))


def valuation_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """The full report in one run: writes its tables and returns the headline figures."""
    split = valuation.split(spark, folder)
    baseline, by_tract = valuation.baseline_holdout(spark, folder), valuation.fixed_effects_holdout(spark, folder)
    scores = valuation.morans_i_permutation(spark, folder).filter("sim = 0").first()
    tables = {
        "town_price_summary": summaries.zone_price_summary(spark, folder),
        "features": baseline_features(spark, folder),
        "summary_statistics": home_jobs.summary_statistics(spark, folder),
        "coefficients": REG.coefficient_table(spark, baseline.model, with_stars=True),
        "fit_statistics": REG.fit_statistics_table(spark, baseline.model),
        "cross_validation": valuation.kfold_cv(spark, folder),
        "price_classes": valuation.score_stacked_classes(spark, folder),
        "error_by_tract": valuation.error_by_tract(spark, folder),
        "error_by_income_context": valuation.error_by_income_context(spark, folder),
    }
    for name, table in tables.items():
        sinks.write_table(table, output_path(spark, f"report_{name}"))
    n_labelled, n_training = split.agg(F.count("*"), F.count_if("is_train")).first()
    n_asked = Workload(spark, folder).homes("to_predict").filter("to_predict = 1").count()
    metrics = [valuation.model_metrics(h.rows, "").first() for h in (baseline, by_tract)]
    row = (
        n_labelled, n_training, n_labelled - n_training, n_asked, baseline.model.r2 if baseline.model.n else None,
        *(m[k] for m in metrics for k in ("mae", "mape")), scores["moran_i"], scores["p_value"],
    )
    schema = "n_labelled bigint, n_training bigint, n_holdout bigint, n_to_predict bigint, r2 double, mae double, mape double, fe_mae double, fe_mape double, moran_i double, moran_p double"
    return spark.createDataFrame([row], schema)
