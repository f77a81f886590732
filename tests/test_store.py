import os
import shutil

import pyarrow.parquet as pq

from plotwise.plans.workload import Workload


def test_prepared_tables_follow_changed_files(spark, sf_small, out_dir):
    path = os.path.join(out_dir, "homes.parquet")
    shutil.copyfile(os.path.join(sf_small, "homes.parquet"), path)
    before = Workload(spark, out_dir).points
    assert Workload(spark, out_dir).points is before

    homes = pq.read_table(path)
    pq.write_table(homes.slice(0, len(homes) // 2), path)
    after = Workload(spark, out_dir).points
    assert 0 < after.count() < before.count()
