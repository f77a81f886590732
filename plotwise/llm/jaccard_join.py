"""Groups of texts that share most of their five-word shingles.

Two texts link when their shingle sets have a Jaccard similarity of 0.8 or more.  The
shingles of a set are ordered rare first, so linked sets share one in their short
prefixes; a join on prefix shingles finds the candidates.  Length, position and suffix
filters drop most others, and each pair left is verified once on its whole texts.

Equal sets are one set from the start.  A shingle with many sets gives no pairs among all
of them: each set is first compared with one other, the smallest of most of its shingles.
Only where these links leave a shingle's sets in several components are the rest compared,
and then only across components, which cannot change the result.

How rare a shingle is comes from counts by hash class over all texts, an array of fixed
size.  Any order is right; a better one only saves work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotwise.llm.components import components, packed
from plotwise.llm.words import flatten, grams, mix, shingle_sets, slices, words

PERCENT = 80
CLASSES = 1 << 20
_SLICE = 1 << 14
#: Turns of comparing with one more set; they only save work, as the full comparison follows.
TURNS = 5
#: Ids that may be sent to every task (8 bytes each); more take a shuffle of the texts.
SENT_IDS = 1_000_000
SETS_PER_PART = 30_000  # rows of a few hundred bytes
PARTS = 32  # hash ranges whose sizes bound how much two sets can share


def _count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES, np.int64)
    for batch in batches:
        texts = batch.column(0)
        for a, b in slices(texts):
            w = words(flatten(texts.slice(a, b - a)), lower=True)
            total += np.bincount((grams(w.key, w.text, 5)[0] % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES)
    if total.any():
        parts = total.reshape(-1, _SLICE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array(list(parts), pa.list_(pa.int64()))], ["part", "counts"]
        )


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often shingles of each hash class stand in all texts."""
    add = lambda d: pd.DataFrame({"part": d["part"].iloc[:1], "counts": [np.sum(list(d["counts"]), axis=0)]})
    schema = "part int, counts array<bigint>"
    rows = docs.select("text").mapInArrow(_count_classes, schema).groupBy("part").applyInPandas(add, schema).collect()
    counts = np.zeros((CLASSES // _SLICE, _SLICE), np.int64)
    for row in rows:
        counts[row.part] = row.counts
    return np.minimum(counts.ravel(), np.iinfo(np.int32).max).astype(np.int32)


SETS = "doc_id bigint, n int, sign_a bigint, sign_b bigint, prefix array<bigint>, spread array<int>"


def _sets(counts: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                text, key = shingle_sets(flatten(part.column(1)))
                rows = part.num_rows
                n = np.bincount(text, minlength=rows)
                begins = np.concatenate(([0], np.cumsum(n)))
                signs = []
                for salt in (1, 2):
                    total = np.append(np.cumsum(mix(key ^ np.uint64(salt))), np.uint64(0))
                    ends = total[begins[1:] - 1]
                    ends[begins[1:] == 0] = 0
                    signs.append(np.diff(ends, prepend=np.uint64(0)).view(np.int64))
                spread = np.bincount(text * PARTS + (key >> np.uint64(59)).astype(np.int64), minlength=rows * PARTS)
                common = counts[(key % np.uint64(CLASSES)).astype(np.int64)]
                order = np.lexsort((key, common, text))
                place = np.arange(len(key)) - begins[text]
                # As many of the rarest as may be missing from a similar set, and one.
                size = np.where(n > 0, n - -(-PERCENT * n // 100) + 1, 0)
                prefix = key[order][place < size[text]].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), pa.array(n, pa.int32()), pa.array(signs[0]), pa.array(signs[1]),
                        pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(size))), pa.int32()), pa.array(prefix)),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(rows + 1) * PARTS, pa.int32()), pa.array(spread, pa.int32())
                        ),
                    ],
                    ["doc_id", "n", "sign_a", "sign_b", "prefix", "spread"],
                )

    return run


def _may_reach(shared: Column, n: Column, m: Column) -> Column:
    """Whether sets of n and m shingles with at most ``shared`` in common can be similar enough."""
    return (100 + PERCENT) * shared >= PERCENT * (n + m)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column(2)):
            part = batch.slice(a, b - a)
            (row_x, x), (row_y, y) = (shingle_sets(flatten(part.column(i))) for i in (2, 3))
            own = lambda row, key: mix(key + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            both = np.bincount(row_x[np.isin(own(row_x, x), own(row_y, y))], minlength=part.num_rows)
            either = np.bincount(row_x, minlength=part.num_rows) + np.bincount(row_y, minlength=part.num_rows) - both
            yield part.select([0, 1]).filter(pa.array((100 * both >= PERCENT * either) & (both > 0)))


def similar(pairs: DataFrame, groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (x, y) whose whole texts are similar enough."""
    side = lambda name: groups.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("spread").alias(f"s_{name}"))
    most = F.aggregate(F.zip_with("s_x", "s_y", lambda p, q: F.least(p, q)), F.lit(0), lambda a, b: a + b)
    near = packed(
        pairs.join(side("x"), "x")
        .join(side("y"), "y")
        .where(_may_reach(F.least("n_x", "n_y"), F.col("n_x"), F.col("n_y")) & _may_reach(most, F.col("n_x"), F.col("n_y")))
        .select("x", "y")
    )
    ids = near.select(F.explode(F.array("x", "y")).alias("doc_id")).distinct()
    few = ids.limit(SENT_IDS + 1).count() <= SENT_IDS
    texts = docs.select("doc_id", "text").join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")
    both = near.join(texts.toDF("x", "text_x"), "x").join(texts.toDF("y", "text_y"), "y")
    return both.select("x", "y", "text_x", "text_y").mapInArrow(_verify, "x bigint, y bigint")


def _apart(found: DataFrame, label: DataFrame) -> DataFrame:
    """Shingles whose sets lie in several components, with these sets and their components."""
    labelled = found.drop("low").join(label, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = labelled.groupBy("shingle").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d")
    return labelled.join(apart.select("shingle"), "shingle", "left_semi")


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest id reachable by links) for each row of ``docs``.

    Needs doc_id and text.  Null texts and those without words have no shingles and no
    links.  Rows that repeat an id give a row each.  A null id links with nothing and has a
    null component.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = packed(docs.mapInArrow(_sets(shingle_counts(docs)), SETS), SETS_PER_PART)
    same = ["sign_a", "sign_b", "n"]
    groups = packed(
        sets.where("n > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("id"), F.first("prefix").alias("prefix"), F.first("spread").alias("spread")),
        SETS_PER_PART,
    )
    prefixes = groups.select("id", "n", F.posexplode("prefix").alias("place", "shingle"))
    shared = prefixes.groupBy("shingle").agg(F.min("id").alias("low"), F.count("*").alias("sets")).where("sets > 1")
    found = packed(prefixes.join(shared.drop("sets"), "shingle"))
    # One partner for each set: the one that most of its shingles name.
    first = packed(found.where("low < id").groupBy(F.col("id").alias("x")).agg(F.mode("low", True).alias("y")))
    links = packed(similar(first, groups, docs))
    label = components(links)

    tried = first
    for turn in range(TURNS):
        rest = packed(_apart(found, label))
        sizes = rest.groupBy("shingle", "component").count().groupBy("shingle")
        sizes = sizes.agg(F.sum("count").alias("n"), F.sum(F.pow("count", F.lit(2))).alias("inner"))
        rows, across = sizes.agg(F.sum("n"), F.sum((F.pow("n", F.lit(2)) - F.col("inner")) / 2)).first()
        if (across or 0) <= 8 * (rows or 0):
            break
        turned = F.xxhash64("id", F.lit(turn))
        pivot = rest.groupBy("shingle").agg(F.min_by("id", turned).alias("y"), F.min_by("component", turned).alias("c"))
        pairs = rest.join(pivot, "shingle").where("component <> c").groupBy("id").agg(F.mode("y", True).alias("y"))
        pairs = pairs.select(F.greatest("id", "y").alias("x"), F.least("id", "y").alias("y")).distinct()
        pairs = packed(pairs.join(tried, ["x", "y"], "left_anti"))
        links = packed(links.unionByName(similar(pairs, groups, docs)))
        tried, label = tried.unionByName(pairs), components(links)
    else:
        rest = packed(_apart(found, label))
    x, y = rest.alias("x"), rest.alias("y")
    # Similar sets share at least ``least`` shingles, so the first of these has few before it in either set.
    least = F.ceil(PERCENT * (F.col("x.n") + F.col("y.n")) / (100 + PERCENT))
    early = lambda t: F.col(f"{t}.place") <= F.col(f"{t}.n") - least
    across = (
        x.join(y, F.expr("x.shingle = y.shingle and x.id > y.id and x.component <> y.component"))
        .where(early("x") & early("y"))
        .select(F.col("x.id").alias("x"), F.col("y.id").alias("y"))
        .distinct()
        .join(tried, ["x", "y"], "left_anti")
    )
    label = components(links.unionByName(similar(across, groups, docs)))
    return (
        sets.select("doc_id", *same)
        .join(groups.select(*same, "id"), same, "left")
        .join(label, "id", "left")
        .select(
            "doc_id",
            F.col("n").cast("bigint").alias("n_shingles"),
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id")).alias("component_id"),
        )
    )
