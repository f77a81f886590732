"""Error measures of the attribute model against pandas on the smallest tables."""

import numpy as np
import pytest

from plotwise.plans import model_jobs


def test_error_measures_match_pandas(spark, sf_small):
    e = model_jobs.prediction_errors(spark, sf_small).toPandas().astype(float)
    error = e["predicted"] - e["price"]
    np.testing.assert_allclose(e["error"], error)
    np.testing.assert_allclose(e["ape_observed"], (error.abs() / e["price"]).where(e["price"] != 0))
    np.testing.assert_allclose(e["ape_predicted"], (error.abs() / e["predicted"]).where(e["predicted"] != 0))
    total = model_jobs.holdout_metrics(spark, sf_small).first()
    assert total["n"] == error.notna().sum()
    assert total["mae"] == pytest.approx(error.abs().mean())
    assert total["mape"] == pytest.approx(e["ape_observed"].mean())
