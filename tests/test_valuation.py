import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from plotwise.operators import homes as H
from plotwise.plans import features as FE
from plotwise.plans import model_jobs, valuation


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(autouse=True)
def outputs(spark, out_dir):
    spark.conf.set("plotwise.output.dir", out_dir)


def test_split_takes_ceil_three_quarters_per_stratum(spark, folder):
    s = valuation.split(spark, folder)
    g = s.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("is_train").cast("int")).alias("t")).collect()
    assert g and all(r["t"] == math.ceil(0.75 * r["n"]) for r in g)


def test_holdout_predictions_match_numpy_refit(spark, folder):
    s = valuation.split(spark, folder)
    cols = FE.BASELINE_PREDICTORS
    train = s.filter("is_train").select("price", *cols).dropna().toPandas()
    X = np.column_stack([np.ones(len(train))] + [train[c].astype(float) for c in cols])
    beta, *_ = np.linalg.lstsq(X, train["price"].astype(float), rcond=None)
    hold = valuation.holdout_evaluation(spark, folder).toPandas().set_index("musa_id")
    feats = s.filter(~F.col("is_train")).select("musa_id", *cols).toPandas().set_index("musa_id")
    assert set(hold.index) == set(feats.index)
    complete = feats.dropna()
    pred = np.column_stack([np.ones(len(complete))] + [complete[c].astype(float) for c in cols]) @ beta
    got = hold.loc[complete.index, "predicted"].to_numpy()
    assert np.allclose(got, pred, rtol=1e-6, atol=1e-3)
    assert hold.loc[feats.index.difference(complete.index), "predicted"].isna().all()


def test_kfold_means_and_sizes(spark, folder):
    rows = {r["fold"]: r for r in valuation.kfold_cv(spark, folder, folds=10).collect()}
    folds = [rows[f] for f in range(1, 11)]
    assert max(r["n"] for r in folds) - min(r["n"] for r in folds) <= 1
    assert rows[0]["n"] == sum(r["n"] for r in folds)
    assert math.isclose(rows[0]["mae"], sum(r["mae"] for r in folds) / 10)


def test_group_effect_law(spark, folder):
    for r in model_jobs.group_effect_check(spark, folder).collect():
        assert math.isclose(r["mean_price"], r["mean_fitted"], rel_tol=1e-9)


def test_scored_ids_are_exact(spark, folder):
    got = {r["musa_id"] for r in valuation.score_unlabelled(spark, folder).collect()}
    cur = H.current(spark.read.parquet(f"{folder}/homes.parquet"))
    want = {r["musa_id"] for r in cur.filter("to_predict = 1").collect()}
    assert got == want


def test_prediction_error_example(spark):
    df = spark.createDataFrame([(1, 100.0, 80.0), (2, 0.0, 5.0), (3, 10.0, None)], "musa_id long, price double, predicted double")
    r = {x["musa_id"]: x for x in valuation.errors(df).collect()}
    assert r[1]["error"] == -20.0 and math.isclose(r[1]["ape"], 0.2)
    assert r[2]["ape"] is None and r[3]["error"] is None
