"""Report jobs against pandas and numpy."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plotwise.plans import layer_jobs, model_jobs, report, valuation
from plotwise.plans.features import BASELINE_PREDICTORS, features
from plotwise.plans.workload import Workload


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def holdout(spark, folder):
    return valuation.baseline_holdout(spark, folder).rows.filter("predicted is not null").toPandas()


def test_specifications_share_homes_and_match_numpy(spark, folder):
    got = report.compare_specifications(spark, folder).toPandas().set_index("model")
    assert got.n_predictors.to_dict() == {"screening": 6, "baseline": 22, "batch": 24, "draft": 26}
    assert got.n_train.nunique() == got.n_holdout.nunique() == 1 and got.r2["draft"] >= got.r2["batch"]
    towns = {k: F.array_contains("towns", t).cast("int") for k, t in report.FURTHER_TOWNS.items()}
    rows = valuation.split(spark, folder).withColumns(towns).toPandas()
    rows = rows.dropna(subset=[p for ps in report.SPECIFICATIONS.values() for p in ps])
    train, rest = rows[rows.is_train], rows[~rows.is_train]
    for model, predictors in report.SPECIFICATIONS.items():
        scale = train[predictors].astype(float).abs().max().replace(0, 1)
        design = lambda part: np.column_stack([np.ones(len(part)), part[predictors].astype(float) / scale])
        beta, _, rank, _ = np.linalg.lstsq(design(train), train.price, rcond=1e-9)
        r2 = 1 - ((train.price - design(train) @ beta) ** 2).sum() / ((train.price - train.price.mean()) ** 2).sum()
        assert got.r2[model] == pytest.approx(r2, abs=1e-7)
        assert got.adj_r2[model] == pytest.approx(1 - (1 - r2) * (len(train) - 1) / (len(train) - rank), abs=1e-7)
        assert got.mae[model] == pytest.approx((design(rest) @ beta - rest.price).abs().mean(), rel=1e-4)


def test_comparable_sales_match_brute_force(spark, folder):
    homes = Workload(spark, folder).homes("price", "to_predict", "total_finished_sf", "x", "y").toPandas()
    sales = homes[(homes.to_predict == 0) & homes.price.notna() & homes.x.notna() & (homes.total_finished_sf > 0)]
    got = report.comparable_sales(spark, folder).toPandas().set_index("musa_id")
    asked = homes[homes.to_predict == 1]
    assert sorted(got.index) == sorted(asked.musa_id)
    for home in asked.itertuples():
        row = got.loc[home.musa_id]
        if np.isnan(home.x):
            assert row.n_sales == 0 and np.isnan(row.price_sf)
            continue
        near = sales.assign(d=np.hypot(sales.x - home.x, sales.y - home.y)).sort_values(["d", "musa_id"]).head(5)
        assert row.n_sales == 5 and row.max_dist == pytest.approx(near.d.max())
        assert row.price_sf == pytest.approx((near.price / near.total_finished_sf).median())


def test_ratios_of_exact_and_hand_worked_predictions(spark):
    kind = "price double, predicted double, groups array<struct<kind:string,name:string>>"
    rows = [(100.0, 100.0, [("t", "same")]), (300.0, 300.0, [("t", "same")]), (100.0, 110.0, [("t", "a")]), (200.0, 180.0, [("t", "a")]), (400.0, 400.0, [("t", "a")])]
    groups = spark.createDataFrame([(("t", n),) for n in ("same", "a", "none", "a")], "group struct<kind:string,name:string>")
    got = {r["group_name"]: tuple(r)[2:] for r in report.assessment_ratios(spark.createDataFrame(rows, kind), groups).collect()}
    assert got["same"] == (2, 1.0, 0.0, 1.0) and got["none"] == (0, None, None, None)
    assert got["a"] == pytest.approx((3, 1.0, 100 * (0.1 + 0.1) / 3, 1.0 / (690 / 700)))


def test_ratio_groups_are_complete(spark, folder):
    got = report.ratio_study(spark, folder).toPandas().set_index(["group_kind", "group_name"])
    towns = set(Workload(spark, folder).town_names)
    assert {name for kind, name in got.index if kind == "town"} == towns and len(got) == 6 + len(towns)
    assert got.n["price_class"].sum() == got.n["all", "all"]


@pytest.mark.parametrize("n", [60, 4, 1, 0])
def test_clusters_match_numpy(spark, n):
    draw = np.random.default_rng(n)
    x, y, e = draw.random(n), draw.random(n), draw.normal(size=n) * 10 + 1e6
    if n > 20:
        e[x > 0.7] += 60
    rows = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(zip(x, y, e))], "musa_id long, x double, y double, error double")
    got = report.local_clusters(rows).toPandas().sort_values("musa_id")
    assert len(got) == n
    for i, row in enumerate(got.itertuples()):
        others = np.delete(np.arange(n), i)
        if n < 6:
            assert row.cluster is None and np.isnan(row.score if row.score is not None else np.nan)
            continue
        near = others[np.argsort(np.hypot(x[others] - x[i], y[others] - y[i]))[:5]]
        lag, a, v = e[near].mean(), e[others].mean(), e[others].var(ddof=1)
        score = (lag - a) / np.sqrt(v / 5 * (1 - 5 / (n - 1)))
        assert row.score == pytest.approx(score, abs=1e-6) and row.lag == pytest.approx(lag)
        words = ["high" if value > e.mean() else "low" for value in (e[i], lag)]
        assert row.cluster == ("none" if abs(score) <= 1.96 else "-".join(words))
    assert n != 60 or set(got.cluster) > {"none"}


def test_headline_figures_agree_with_their_jobs(spark, folder, holdout):
    row = report.valuation_report_run(spark, folder).first()
    assert row["n_training"] + row["n_holdout"] == row["n_labelled"]
    assert row["mae"] == pytest.approx(holdout.abs_error.mean()) and row["mape"] == pytest.approx(holdout.ape.mean())
    assert -1 <= row["moran_i"] <= 1 and 0 < row["moran_p"] <= 1


def test_correlations_match_numpy(spark, folder):
    columns = ["price", *BASELINE_PREDICTORS]
    rows = features(spark, folder).filter("to_predict = 0").select(*columns).toPandas().astype(float).dropna()
    want = pd.DataFrame(np.corrcoef(rows.to_numpy().T), columns, columns)
    got = model_jobs.correlation_matrix(spark, folder).collect()
    assert len(got) == len(columns) * (len(columns) - 1) // 2
    for r in got:
        assert r["n"] == len(rows)
        assert (r["r"] is None and np.isnan(want[r["a"]][r["b"]])) or r["r"] == pytest.approx(want[r["a"]][r["b"]], abs=1e-9)
    significance = {(r["a"], r["b"]): r for r in model_jobs.correlation_significance(spark, folder).collect()}
    for r in got:
        t = None if r["r"] is None else abs(r["r"]) * np.sqrt((r["n"] - 2) / (1 - r["r"] ** 2))
        assert t is None or abs(t - 1.962) < 0.01 or significance[r["a"], r["b"]]["significant"] == (t > 1.962)


def test_zone_errors_match_pandas(spark, folder, holdout):
    towns = layer_jobs.join_intersects(spark, folder).select("musa_id", "zonedesc").distinct().toPandas()
    want = holdout.merge(towns, on="musa_id").groupby("zonedesc")
    got = valuation.error_by_municipality(spark, folder).toPandas().set_index("zonedesc")
    assert set(got.index) == set(Workload(spark, folder).town_names)
    long = valuation.error_by_zone_long(spark, folder).filter("zone_kind = 'town'").toPandas().set_index("zone")
    for town, part in want:
        assert got.n[town] == long.n[town] == len(part)
        assert got.mae[town] == pytest.approx(part.abs_error.mean()) and long.mape[town] == pytest.approx(part.ape.mean())
    assert (got.n[[t for t in got.index if t not in want.groups]] == 0).all()


def test_models_in_long_form_and_lines_match_pandas(spark, folder, holdout):
    wide = {r["model"]: r for r in valuation.fixed_effects_comparison(spark, folder).collect()}
    assert wide["baseline"]["mae"] == pytest.approx(holdout.abs_error.mean())
    for r in valuation.compare_models_long(spark, folder).collect():
        assert r["value"] == wide[r["model"]][r["metric"]]
    line = valuation.observed_on_predicted(spark, folder).filter("model = 'baseline'").first()
    slope, intercept = np.polyfit(holdout.predicted, holdout.price, 1)
    assert (line["slope"], line["intercept"]) == pytest.approx((slope, intercept), rel=1e-6)
