"""Prepared tables and indexes that the jobs of one session share."""

from __future__ import annotations

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from plotwise.sources.tables import TABLES

_STORES: dict[str, tuple[tuple, dict]] = {}


def _files(spark: SparkSession, folder: str) -> Row:
    """Number and digest of the tables' files by path, time and length; contents are not read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    found = found.load(f"{folder.rstrip('/')}/{{{','.join(TABLES)}}}.parquet")
    digest = F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))
    return found.agg(F.count("*"), digest).first()


def store(spark: SparkSession, folder: str) -> dict:
    """What jobs have prepared from the folder's tables; empty again once the session or a table changed.

    Dropping the old values lets Spark's cleaner release their checkpoints.
    """
    state = (spark.sparkContext.applicationId, _files(spark, folder))
    if folder not in _STORES or _STORES[folder][0] != state:
        _STORES[folder] = (state, {})
    return _STORES[folder][1]
