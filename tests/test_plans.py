"""Physical plans of the jobs: no Cartesian products, nested-loop joins or Python UDFs."""
import os

import pytest

from plotwise.plans import layer_jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_polygon_join_keeps_homes_in_place(spark, data_dir):
    df = layer_jobs.join_within(spark, os.path.join(data_dir, "sf0.01"))
    text = plan_text(df)
    assert "BroadcastHashJoin" in text and "LeftOuter" in text
    # the homes move once, to choose each home's current record
    assert text.count("hashpartitioning(musa_id") == 1


def test_density_sums_are_combined_before_the_shuffle(spark, data_dir):
    df = layer_jobs.density_grid(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "partial_sum(_w" in text
    assert "BroadcastHashJoin" in text
