"""Whitening against numpy's own eigenvalues, on made-up vectors with odd rows."""

import numpy as np
import pytest

from plotwise.llm import jobs, whitening

KIND = "vec_id bigint, embedding array<float>, label int"


@pytest.mark.parametrize("spectrum", [[3, 1, 0.5], [1, 1, 1, 1], [5, 5, 2, 2, 0, 0], np.geomspace(1, 1e-9, 40), [0, 0]])
def test_components_rebuild_the_matrix(spectrum):
    q, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(spectrum),) * 2))
    v = q * np.asarray(spectrum, float) @ q.T
    values, axes = whitening.components((v + v.T) / 2)
    assert np.allclose(values, np.sort(spectrum)[::-1], atol=1e-13)
    assert np.allclose(axes * values @ axes.T, v, atol=1e-13)
    assert np.allclose(axes.T @ axes, np.eye(len(spectrum)), atol=1e-13)


def test_whitened_table_matches_numpy(spark, tmp_path):
    draw = np.random.default_rng(5)
    good = (draw.standard_normal((300, 6)) @ draw.standard_normal((6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(good)] + [(7, good[7].tolist(), None)]
    rows += [(900, None, 1), (901, [None] * 6, 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] + [0.0] * 5, 1)]
    spark.createDataFrame(rows, KIND).write.parquet(f"{tmp_path}/embeddings.parquet")
    out = jobs.whiten_embeddings(spark, str(tmp_path)).toPandas()
    assert out.columns.tolist() == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    x = np.floor(64 * np.vstack((good, good[7])).astype(float)).astype(int) + 1_000_000
    n = len(x)
    assert len(out) == 6 * n and (out.n == n).all() and out.identity_error.max() < 1e-9
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - x.mean(0)) @ axes / np.sqrt(values)
    deviation = ((n * x - x.sum(0)) ** 2).sum(1)
    for c, part in out.groupby("component"):
        part = part.sort_values(["vec_id"], kind="stable")
        order = np.argsort(np.append(np.arange(300), 7), kind="stable")
        got = part.whitened.to_numpy() * np.sign(part.whitened.iloc[0] * want[0, c - 1])
        assert np.allclose(got, want[order, c - 1], atol=1e-8)
        assert (part.deviation.to_numpy() == deviation[order]).all()
        assert np.allclose(part.explained, values[c - 1] / values.sum())


def test_no_rows_and_no_spread(spark, tmp_path):
    spark.createDataFrame([(1, None, 1)], KIND).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert jobs.whiten_embeddings(spark, f"{tmp_path}/none").count() == 0
    spark.createDataFrame([(1, [0.5, 0.25], 1), (2, [0.5, 0.25], 1)], KIND).write.parquet(f"{tmp_path}/same/embeddings.parquet")
    rows = jobs.whiten_embeddings(spark, f"{tmp_path}/same").collect()
    assert len(rows) == 4 and all(r["whitened"] is None and r["deviation"] == 0 for r in rows)
