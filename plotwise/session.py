"""Session helpers: local sessions, the shared checkpoint folder, outputs.

Iterative jobs (nearest-neighbour widening, global ranking) cut their lineage
with ``DataFrame.checkpoint()``, which writes to the folder the cluster names in
``spark.checkpoint.dir``.  On a local master with no folder configured, a fresh
temporary folder is used; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "plotwise.output.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "plotwise") -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UTC, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, set up if still unset.

    Reads the SparkContext's checkpoint folder or ``spark.checkpoint.dir``.  A
    fresh temporary folder is created only for a local master; a cluster must
    name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plotwise-ckpt-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return the cut plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one written output.

    Outputs go under ``plotwise.output.dir`` when set, else beside the
    checkpoint folder.  Each call returns a fresh path, so nothing is ever
    overwritten.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        base = checkpoint_dir(spark)
        root = base.rstrip("/") + "-outputs"
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
