"""The feature table and the proximity jobs report the same nearest-neighbour distances."""
import math
import os

from plotwise.plans import features, layer_jobs


def test_feature_distances_agree_with_proximity_jobs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    f = {r["musa_id"]: r for r in features.baseline_features(spark, folder).collect()}
    heads = {r["musa_id"]: r for r in layer_jobs.knn_mean_distance(spark, folder).collect()}
    parks = {r["musa_id"]: r for r in layer_jobs.park_proximity_features(spark, folder).collect()}
    assert set(f) == set(heads) == set(parks)
    for key, row in f.items():
        for mine, theirs in ((row["head_nn5"], heads[key]["head_nn5"]), (row["park_nn1"], parks[key]["park_nn1"])):
            assert (mine is None and theirs is None) or math.isclose(mine, theirs, rel_tol=1e-12)
        p = parks[key]
        if p["park_nn3"] is not None:
            assert p["park_nn1"] <= p["park_nn2"] + 1e-9 <= p["park_nn3"] + 2e-9
