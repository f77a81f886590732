import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plotwise.operators import ranking as R


def test_global_rank_is_a_permutation(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("v"), F.col("id")).repartition(7)
    ranked = R.global_rank(df, [F.col("v"), F.col("id")], "r").collect()
    by_rank = sorted(ranked, key=lambda r: r["r"])
    assert [r["r"] for r in by_rank] == list(range(1, 5001))
    assert [(r["v"], r["id"]) for r in by_rank] == sorted((r["v"], r["id"]) for r in ranked)


def test_quantile_classes_ntile(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 8)] + [(99, None)], "k long, v double")
    got = {r["k"]: r["price_class"] for r in R.quantile_classes(df, "v", "k").collect()}
    assert [got[i] for i in range(1, 8)] == [1, 1, 2, 2, 3, 4, 5]
    assert got[99] is None


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 11)] + [(None,)], "v double")
    got = {round(r["prob"], 2): r["quantile"] for r in R.exact_quantiles(df, "v", [0.01, 0.2, 0.4, 0.6, 0.8]).collect()}
    assert [round(got[p], 10) for p in (0.01, 0.2, 0.4, 0.6, 0.8)] == [1.09, 2.8, 4.6, 6.4, 8.2]


def test_stratified_split_counts(spark):
    rows = []
    k = 0
    for s, n in (("a", 1), ("b", 3), ("c", 4), ("d", 5)):
        for _ in range(n):
            rows.append((k, s))
            k += 1
    rows.append((k, None))
    df = spark.createDataFrame(rows, "k long, s string")
    out = R.stratified_split(df, ["s"], "k").groupBy("stratum").agg(F.sum(F.col("is_train").cast("int")).alias("t"))
    got = {r["stratum"]: r["t"] for r in out.collect()}
    assert got == {"a": 1, "b": 3, "c": 3, "d": 4, "NA": 1}


def test_stratified_split_takes_the_first_of_the_seeded_order_without_sorting(spark):
    df = spark.range(0, 20_000).select(F.col("id").alias("k"), (F.col("id") % 1000 > 3).alias("s"))
    out = R.stratified_split(df, ["s"], "k", 0.6, 5)
    assert "Sort" not in out._jdf.queryExecution().executedPlan().toString()
    rows = out.withColumn("o", R.seeded_order("k", 5)).toPandas()
    assert len(rows) == 20_000
    for _, g in rows.groupby("stratum"):
        g = g.sort_values("o")
        assert g["is_train"].tolist() == [i < np.ceil(len(g) * 0.6) for i in range(len(g))]


def test_stratified_split_counts_with_repeated_and_missing_keys(spark):
    df = spark.createDataFrame([(7, "a")] * 8 + [(None, "b")] * 4 + [(1, "b")], "k long, s string")
    out = R.stratified_split(df, ["s"], "k").groupBy("stratum").agg(F.count_if("is_train").alias("t"))
    assert {r["stratum"]: r["t"] for r in out.collect()} == {"a": 6, "b": 4}


def test_balanced_folds_sizes(spark):
    df = spark.range(0, 1003).select(F.col("id").alias("k"), (F.col("id") % 17).cast("double").alias("v"))
    sizes = [r["count"] for r in R.balanced_folds(df, "v", "k", 100).groupBy("fold").count().collect()]
    assert len(sizes) == 100 and max(sizes) - min(sizes) <= 1 and sum(sizes) == 1003


def test_quantiles_of_large_and_tied_groups_match_numpy(spark):
    """The large groups are narrowed to a range by the sketch, the small ones are not."""
    draw = np.random.default_rng(2)
    groups = {"wide": draw.normal(size=200_000) ** 3, "tied": np.repeat([1.0, 2.0, 5.0], [60_000, 90_001, 50_000]), "few": np.array([3.0, 1.0]), "one": np.array([7.0])}
    rows = pd.concat([pd.DataFrame({"g": g, "v": v}) for g, v in groups.items()] + [pd.DataFrame({"g": ["few"], "v": [np.nan]})])
    probs = [0.0, 0.0001, 0.25, 0.5, 0.75, 1.0]
    got = R.exact_quantiles(spark.createDataFrame(rows).selectExpr("g", "nullif(v, double('nan')) v"), "v", probs, "g").collect()
    assert len(got) == len(groups) * len(probs)
    for r in got:
        assert r["quantile"] == pytest.approx(np.quantile(groups[r["g"]], r["prob"]), rel=1e-12, abs=1e-15)


def test_quantiles_of_nothing(spark):
    assert R.exact_quantiles(spark.createDataFrame([(None,)], "v double"), "v", [0.5]).count() == 0
