"""Texts without the long strings that already stand earlier in the corpus.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier: in a text
with a smaller id, or further left in its own.  All strings are judged on the input.

Texts are indexed in batches.  A batch's suffix array holds the suffixes at content-chosen
places, ordered by the fingerprints of their first bytes: neighbouring windows with the same
least 50-byte fingerprint form one entry, so two equal strings always fall into entries with
equal fingerprints.  Arrays form a logarithmic family: each new one is merged with levels of
its size, and the merge scan reports matches.  Of equal entries only the earliest stays in the
index, so a string that a third of all texts share takes one place per batch.

Where entries have the same fingerprint but differ further on, a repeat begins or ends inside
them.  Their single windows are then indexed and merged in the same way, which makes every
boundary exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotwise.llm.words import Flat, flatten, mix, slices
from plotwise.session import materialize

LENGTH = 100
SEED = 50
MOST = 64  # windows in an entry
BATCH_BYTES = 1 << 20  # text indexed at once, small enough for the processor cache
RANGE_BYTES = 32 << 20  # text whose entries one task merges

_BYTE = np.random.default_rng(99).integers(1, 1 << 63, 256, dtype=np.uint64)
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _join(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    return (a ^ (a >> np.uint64(29))) * _ODD[size % 3] + b * (_ODD[(size + 1) % 3] + np.uint64(2 * size))


def string_fingerprints(data: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each size, the fingerprint of the string of that size at every place."""
    out: list[np.ndarray | None] = [None] * len(sizes)
    done = [0] * len(sizes)
    power, now = 1, _BYTE[data]
    while power <= max(sizes):
        for i, size in enumerate(sizes):
            if size & power:
                old = out[i]
                rest = now[done[i] :]
                out[i] = rest if old is None else _join(old[: len(rest)], rest, size + power)
                done[i] += power
        now = _join(now[:-power], now[power:], power) if len(now) > power else now[:0]
        power *= 2
    return [x if x is not None else now[:0] for x in out]


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width``."""
    span = 1
    while 2 * span <= width:
        x, span = np.minimum(x[:-span], x[span:]), 2 * span
    more = width - span
    return np.minimum(x[:-more], x[more:]) if more else x


ENTRY = ("seed", "rest", "doc", "start", "n")


def entries(flat: Flat) -> dict[str, np.ndarray]:
    """The entries of a batch: runs of neighbouring windows with one least fingerprint."""
    if len(flat.data) < LENGTH:
        return {c: np.zeros(0, np.uint64 if c in ENTRY[:2] else np.int64) for c in ENTRY} | {"split": np.zeros(0, bool)}
    short, whole = string_fingerprints(flat.data, SEED, LENGTH)
    seed = _least(short, LENGTH - SEED + 1)[: len(whole)]
    place = np.arange(len(whole))
    text = np.repeat(np.arange(len(flat)), np.diff(flat.bounds))[: len(whole)]
    inside = place + LENGTH < flat.bounds[text + 1]  # the closing newline is no part of a text
    new = np.concatenate(([True], (seed[1:] != seed[:-1]) | (text[1:] != text[:-1])))
    first = np.maximum.accumulate(np.where(new, place, 0))
    new |= (place - first) % MOST == 0
    lows = np.flatnonzero(new & inside)
    highs = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    rest = mix(whole[lows] + mix(whole[highs] + (highs - lows).astype(np.uint64)))
    # Where the fingerprint stands twice in one entry, the entry may repeat itself.
    least = seed[lows]
    left, right = np.zeros(len(lows), np.int64), np.zeros(len(lows), np.int64)
    open_left, open_right = np.arange(len(lows)), np.arange(len(lows))
    for i in range(LENGTH - SEED + 1):
        hit = short[lows[open_left] + i] == least[open_left]
        left[open_left[hit]] = lows[open_left[hit]] + i
        open_left = open_left[~hit]
        hit = short[highs[open_right] + LENGTH - SEED - i] == least[open_right]
        right[open_right[hit]] = highs[open_right[hit]] + LENGTH - SEED - i
        open_right = open_right[~hit]
    return {
        "split": left != right, "seed": least, "rest": rest, "doc": text[lows], "start": lows - flat.bounds[text[lows]], "n": highs - lows + 1
    }


class Family:
    """Sorted arrays of growing size; equal entries leave the later one in ``repeated``."""

    def __init__(self) -> None:
        self.levels: list[dict[str, np.ndarray]] = []
        self.repeated: list[dict[str, np.ndarray]] = []

    def add(self, array: dict[str, np.ndarray]) -> None:
        self.levels.append(self.merge(array))
        while len(self.levels) > 1 and len(self.levels[-2]["seed"]) <= 2 * len(self.levels[-1]["seed"]):
            self.join_last()

    def join_last(self) -> None:
        a, b = self.levels.pop(), self.levels.pop()
        self.levels.append(self.merge({c: np.concatenate((a[c], b[c])) for c in a}))

    def merge(self, both: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Sort entries, set later equals aside, and mark those that share only the seed."""
        order = np.argsort(both["seed"], kind="stable")
        seed = both["seed"][order]
        alike = seed[1:] == seed[:-1]
        tied = np.flatnonzero(np.append(alike, False) | np.append(False, alike))
        # Few seeds stand twice; only their entries need the full order.
        rows = order[tied]
        order[tied] = rows[np.lexsort((both["start"][rows], both["doc"][rows], both["rest"][rows], both["seed"][rows]))]
        both = {c: v[order] for c, v in both.items()}
        later = np.append(False, alike & (both["rest"][1:] == both["rest"][:-1]))[: len(order)]
        self.repeated.append({c: v[later] for c, v in both.items() if c in ("doc", "start", "n")})
        both = {c: v[~later] for c, v in both.items()}
        alike = both["seed"][1:] == both["seed"][:-1]
        both["split"] = both["split"] | (np.append(alike, False) | np.append(False, alike))[: len(both["seed"])]
        return both

    def finish(self) -> dict[str, np.ndarray]:
        while len(self.levels) > 1:
            self.join_last()
        return self.levels[0]


ARRAYS = "part int, seed array<bigint>, rest array<bigint>, doc array<bigint>, start array<int>, n array<tinyint>, split array<boolean>"
_ARROW = pa.schema(
    [("part", pa.int32())]
    + [(c, pa.list_(t)) for c, t in zip((*ENTRY, "split"), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int8(), pa.bool_()), strict=True)]
)
SPANS = "doc_id bigint, start int, n int, seed bigint"


def _send(found: dict[str, np.ndarray], key: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """One row per range of keys, with the range's part of an array.

    Entries travel in the order of the texts, which compresses well; merging sorts them.
    """
    part = (mix(key) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((found["start"], found["doc"], part))
    numbers, starts = np.unique(part[order], return_index=True)
    if not len(numbers):
        return
    offsets = pa.array(np.append(starts, len(part)), pa.int32())
    columns = [pa.array(numbers, pa.int32())]
    for field in list(_ARROW)[1:]:
        values = found[field.name][order]
        values = values.view(np.int64) if values.dtype == np.uint64 else values
        columns.append(pa.ListArray.from_arrays(offsets, pa.array(values, field.type.value_type)))
    yield pa.RecordBatch.from_arrays(columns, schema=_ARROW)


def _index(parts: int):
    """Arrays of whole batches; what repeats within a batch travels along as spans of part -1 - n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b in slices(batch.column(1), BATCH_BYTES):
                found = entries(flatten(batch.column(1).slice(a, b - a)))
                found["doc"] = ids[a:b][found["doc"]]
                family = Family()
                kept = family.merge(found)
                yield from _send(kept, kept["seed"], parts)
                again = family.repeated[0]
                none = np.zeros(len(again["doc"]), np.uint64)
                own = again | {"seed": none, "rest": none, "split": none.astype(bool)}
                for row in _send(own, again["doc"].astype(np.uint64), parts):
                    yield row.set_column(0, "part", pa.array(-1 - row.column(0).to_numpy(), pa.int32()))

    return run


def _spans(found: dict[str, np.ndarray], seed: np.ndarray | None = None) -> pd.DataFrame:
    """Repeated windows (seed 0) or entries to look into (their seed), neighbours joined where possible."""
    doc, start, n = found["doc"], found["start"].astype(np.int64), found["n"].astype(np.int64)
    if seed is None and len(doc):
        order = np.lexsort((start, doc))
        doc, start, end = doc[order], start[order], (start + n)[order]
        new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])))
        doc, start, n = doc[new], start[new], np.maximum.reduceat(end, new) - start[new]
    seed = np.zeros(len(doc), np.int64) if seed is None else seed
    return pd.DataFrame({"doc_id": doc, "start": start, "n": n, "seed": seed})


def _merge_arrays(rows: pd.DataFrame) -> pd.DataFrame:
    """Merge all arrays of one range of keys."""
    cells = lambda c: [np.asarray(x) for x in rows[c]]
    if rows["part"].iloc[0] < 0:
        return _spans({c: np.concatenate(cells(c)) for c in ("doc", "start", "n")})
    family = Family()
    for values in zip(*(cells(c) for c in (*ENTRY, "split")), strict=True):
        family.add(dict(zip((*ENTRY, "split"), values, strict=True)))
    kept = family.finish()
    again = {c: np.concatenate([r[c] for r in family.repeated]) for c in ("doc", "start", "n")}
    split = kept["split"] & (kept["seed"] != 0)
    inner = {c: v[split] for c, v in kept.items()}
    return pd.concat([_spans(again), _spans(inner, inner["seed"])])


def _windows(parts: int):
    """Arrays of the single windows of entries that need a closer look."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b in slices(batch.column(1), BATCH_BYTES):
                flat = flatten(batch.column(1).slice(a, b - a))
                inner = batch.column(2).slice(a, b - a)
                row = np.repeat(np.arange(b - a), np.diff(inner.offsets.to_numpy()))
                start, n, seed = (x.to_numpy() for x in inner.flatten().flatten())
                (whole,) = string_fingerprints(flat.data, LENGTH)
                each = np.repeat(np.arange(len(n)), n)
                place = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
                key = mix(whole[flat.bounds[row[each]] + place])
                found = {
                    "seed": key, "rest": np.zeros(len(key), np.int64), "doc": ids[a:b][row[each]], "start": place,
                    "n": np.ones(len(key), np.int8), "split": np.zeros(len(key), bool),
                }
                # Windows go by their entry's seed, so that neighbours meet in one task.
                yield from _send(found, seed[each].view(np.uint64), parts)

    return run


KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the covered bytes out of each text."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            data = (text.as_py() or "").encode()
            kept, at, removed, runs = [], 0, 0, 0
            low = high = 0
            for start, end in [*sorted((s["start"], s["start"] + s["n"] + LENGTH - 1) for s in spans.as_py() or ()), (len(data) + 1, 0)]:
                if start > high:
                    if high > low:
                        kept.append(data[at:low])
                        at, removed, runs = high, removed + high - low, runs + 1
                    low, high = start, end
                else:
                    high = max(high, end)
            rows.append((len(data), removed, runs, b"".join([*kept, data[at:]])))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept`` (the bytes left) of each text.

    Needs doc_id and text.  A null text is empty.  Rows that repeat an id are one text, the
    greatest.  Texts without an id are compared with nothing and stay whole.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    named = docs.where("doc_id is not null")
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    total, most = (
        named.groupBy("doc_id").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows")).agg(F.sum("bytes"), F.max("rows")).first()
    )
    if (most or 0) > 1:
        named = named.groupBy("doc_id").agg(F.max("text").alias("text"))
    parts = max(1, -(-(total or 0) // RANGE_BYTES))
    merged = lambda arrays: arrays.groupBy("part").applyInPandas(_merge_arrays, SPANS)

    found = materialize(merged(named.mapInArrow(_index(parts), ARRAYS)))
    spans = lambda rows, *extra: rows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", *extra)).alias("spans"))
    inner = named.join(spans(found.where("seed <> 0"), "seed"), "doc_id").select("doc_id", "text", "spans")
    exact = materialize(merged(inner.mapInArrow(_windows(parts), ARRAYS)).where("seed = 0"))
    covered = spans(found.where("seed = 0").unionByName(exact))
    return (
        named.join(covered, "doc_id", "left")
        .select("doc_id", "text", "spans")
        .unionByName(docs.where("doc_id is null").withColumn("spans", F.lit(None).cast("array<struct<start:int,n:int>>")))
        .mapInArrow(_cut, KEPT)
    )
