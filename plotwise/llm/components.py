"""Connected components of a table of links, without collecting it anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotwise.session import materialize


ROWS_PER_PART = 500_000


def packed(df: DataFrame, rows_per_part: int | None = None) -> DataFrame:
    """``df`` written to the checkpoint folder, read back in as few parts as its rows need.

    Small tables then don't leave a file per task in every later shuffle.
    """
    df = materialize(df)
    return df.coalesce(1 + df.count() // (rows_per_part or ROWS_PER_PART))


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of one part, replaced by one from each id to the smallest that this part connects it with."""
    links = [np.stack([column.to_numpy() for column in batch.columns]) for batch in batches]
    if not links:
        return
    ids, place = np.unique(np.concatenate(links, axis=1), return_inverse=True)
    a, b = place.reshape(2, -1)
    least = np.arange(len(ids))
    while len(a):
        # Every root takes the smallest root linked to it, then all ids look up their new root.
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least[least] != least).any():
            least = least[least]
        a, b = least[a], least[b]
        a, b = a[a != b], b[a != b]
    moved = least != np.arange(len(ids))
    yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[least[moved]])], ["a", "b"])


def _digest(edges: DataFrame) -> tuple:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) for every linked id but the smallest of each component.

    ``links`` has two columns of ids; order, repeats and self-links don't matter, and links
    with a null are ignored.  Each part of the links first becomes stars of its own.  Where
    there are several parts, rounds over all of them follow: each links every node's greater
    neighbours to its smallest one, then its smaller neighbours to their smallest, until only
    stars are left.
    """
    edges = packed(links.toDF("a", "b").where("a <> b").select(F.col("a").cast("bigint"), F.col("b").cast("bigint")))
    while True:
        whole = edges.count() < ROWS_PER_PART  # then it is a single part
        edges = packed(edges.mapInArrow(_stars, "a bigint, b bigint"))
        if whole:
            break
        before = _digest(edges)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = packed(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        if _digest(edges) == before:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
