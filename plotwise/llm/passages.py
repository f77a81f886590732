"""Passages that nearly repeat a passage of another text.

A text is a sequence of five-word shingles.  Under one hash function, all passages of a
text whose smallest shingle is the same form a compact window: the smallest shingle's
place, and how far the passage may reach before a smaller one comes.  The Cartesian tree of
the hashes gives these windows; only those that can hold 50 words matter, about two per
50 words.  Two near copies of a passage share most of their smallest shingles, so windows
are joined on them, and texts whose windows meet others under enough hash functions are
verified: around the shared shingle, the longest stretch with a similarity of 0.8 or more.

Windows with one smallest shingle are first linked with the one in the text of the smallest
id, so a passage that many texts share gives one link per text.  That text may hold only part
of a passage that others share whole.  So each window that no found passage covers is then
compared with all others of its smallest shingle in texts with smaller ids, until one matches.
For this the shingles of these windows travel, and only pairs that share enough of them are
tried.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotwise.llm.words import flatten, grams, mix, slices, words
from plotwise.session import materialize

NGRAM = 5
LEAST_WORDS = 50
LEAST = LEAST_WORDS - NGRAM + 1  # shingles
SIMILARITY = 0.8
HASHES = 4
ENOUGH = 2
RANGE_BYTES = 32 << 20
CONTENT_PARTS = 16  # per range, as windows with their shingles take more room

WINDOW = ("value", "doc", "place", "low", "high")


def _nearest_smaller(value: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value to the left in the same text, or -1.

    Each guess skips only greater values, so jumping to the guess's own guess is safe.
    """
    guess = np.arange(len(value)) - 1
    while True:
        at = np.maximum(guess, 0)
        wrong = (guess >= 0) & (text[at] == text) & (value[at] >= value)
        if not wrong.any():
            return np.where((guess >= 0) & (text[at] == text), guess, -1)
        guess[wrong] = guess[guess[wrong]]


def compact_windows(key: np.ndarray, text: np.ndarray, salt: int) -> dict[str, np.ndarray]:
    """Windows of LEAST shingles or more under one hash function; places index ``key``."""
    value = mix(key ^ mix(np.array([salt + 1], np.uint64)))
    m = len(value) - LEAST + 1
    if m <= 0:
        return {c: np.zeros(0, np.uint64 if c == "value" else np.int64) for c in WINDOW}
    least, span = value, 1
    while 2 * span <= LEAST:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[: m], least[LEAST - span : LEAST - span + m])
    whole = text[:m] == text[LEAST - 1 :]
    starts = np.flatnonzero(whole & np.append(True, (least[1:] != least[:-1]) | ~whole[:-1]))
    place = np.full(len(starts), -1)
    for i in range(LEAST):
        place = np.where((place < 0) & (value[starts + i] == least[starts]), starts + i, place)
    place = np.unique(place)
    own, where = value[place], text[place]
    begins = np.searchsorted(text, where)
    ends = np.searchsorted(text, where, "right")
    left = _nearest_smaller(own, where)
    right = _nearest_smaller(own[::-1], where[::-1])[::-1]
    right = np.where(right >= 0, len(own) - 1 - right, -1)
    low = np.where(left >= 0, place[left] + 1, begins)
    high = np.where(right >= 0, place[right], ends)
    return {"value": own, "doc": where, "place": place, "low": low, "high": high}


ARRAYS = "part int, " + ", ".join(f"{c} array<{'bigint' if c in ('value', 'doc') else 'int'}>" for c in WINDOW)
_LINK = [*WINDOW[1:], *[f"{c}_y" for c in WINDOW[1:]]]
SHARED_WINDOWS = "value bigint, earlier int, " + ", ".join(f"{c} {'bigint' if c.startswith('doc') else 'int'}" for c in _LINK)


def _rows(found: dict[str, np.ndarray], part: np.ndarray) -> pa.RecordBatch:
    """One row per part."""
    order = np.argsort(part, kind="stable")
    numbers, starts = np.unique(part[order], return_index=True)
    offsets = pa.array(np.append(starts, len(part)), pa.int32())
    columns = [pa.array(numbers, pa.int32())]
    for c in WINDOW:
        values = found[c][order]
        values = values.view(np.int64) if values.dtype == np.uint64 else values
        columns.append(pa.ListArray.from_arrays(offsets, pa.array(values, pa.int64() if c in ("value", "doc") else pa.int32())))
    return pa.RecordBatch.from_arrays(columns, ["part", *WINDOW])


def _index(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b in slices(batch.column(1)):
                w = words(flatten(batch.column(1).slice(a, b - a)), lower=True)
                key, first = grams(w.key, w.text, NGRAM)
                text = w.text[first]
                begins = np.searchsorted(text, np.arange(b - a))
                found = [compact_windows(key, text, k) for k in range(HASHES)]
                found = {c: np.concatenate([f[c] for f in found]) for c in WINDOW}
                for c in ("place", "low", "high"):
                    found[c] = found[c] - begins[found["doc"]]
                found["doc"] = ids[a:b][found["doc"]]
                if len(found["doc"]):
                    yield _rows(found, (found["value"] % np.uint64(parts)).astype(np.int64))

    return run


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """Windows whose value several texts have, each beside the first of its value.

    ``earlier`` counts the windows of the value in texts with smaller ids.
    """
    found = {c: np.concatenate([np.asarray(x) for x in rows[c]]) for c in WINDOW}
    order = np.lexsort((found["place"], found["doc"], found["value"]))
    found = {c: v[order] for c, v in found.items()}
    at = np.arange(len(order))
    new = _new(found["value"])
    first = np.maximum.accumulate(np.where(new, at, 0))
    earlier = np.maximum.accumulate(np.where(new | _new(found["doc"]), at, 0)) - first
    several = np.maximum.reduceat(earlier, np.flatnonzero(new))[np.cumsum(new) - 1] > 0
    beside = {f"{c}_y": found[c][first] for c in WINDOW[1:]}
    return pd.DataFrame({"value": found["value"], "earlier": earlier} | {c: found[c] for c in WINDOW[1:]} | beside)[several]


FOUND = "doc_id bigint, first_word int, n_words int, other_id bigint, other_first_word int, similarity double"
_FOUND = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.float64()]
#: What a shingle adds when both passages have it, and takes when not, so that a sum above 0 means enough similarity.
SHARED = 2 * SIMILARITY / (1 + SIMILARITY)


def _new(ids: np.ndarray) -> np.ndarray:
    """Marks rows whose id differs from the row before."""
    return np.append(True, ids[1:] != ids[:-1])[: len(ids)]


def _runs(ids: np.ndarray, texts: pa.Array) -> Iterator[tuple[int, int, pa.Array, np.ndarray]]:
    """Row ranges with their texts, those of neighbouring rows with one id only once, and each row's text number."""
    for i, j in slices(pc.if_else(pa.array(_new(ids)), texts, pa.scalar(None, texts.type))):
        new = _new(ids[i:j])
        yield i, j, texts.slice(i, j - i).filter(pa.array(new)), np.cumsum(new) - 1


def _cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The part of each text from its shingle ``first`` to before ``last``; rows of one id have one text."""
    for ids, first, last, texts in batches:
        first, last = (c.to_numpy(zero_copy_only=False) for c in (first, last))
        parts = []
        for i, j, own, row in _runs(ids.to_numpy(zero_copy_only=False), texts):
            flat = flatten(own)
            w = words(flat)
            begins = np.searchsorted(w.text, np.arange(len(own)))[row]
            starts, ends = w.start[begins + first[i:j]], w.end[begins + last[i:j] + NGRAM - 2]
            parts += [flat.data[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        yield pa.array(parts, pa.binary()).cast(pa.string())


def _shingles(texts: pa.Array) -> list[np.ndarray]:
    """Each text's shingles in order."""
    w = words(flatten(texts), lower=True)
    key, first = grams(w.key, w.text, NGRAM)
    return np.split(key, np.searchsorted(w.text[first], np.arange(1, len(texts))))


def _stretch(x: np.ndarray, skipped: int, y: np.ndarray, link: dict) -> tuple[int, int, int, float] | None:
    """The longest similar stretch around the shared shingle: start in x, shingles, start in y, similarity.

    ``x`` lacks the first ``skipped`` shingles of its text.
    """
    back = min(link["place"] - link["low"], link["place_y"] - link["low_y"])
    ahead = min(link["high"] - link["place"], link["high_y"] - link["place_y"])
    a, b = link["place"] - back, link["place_y"] - back
    own, other = x[a - skipped : a - skipped + back + ahead], y[b : b + back + ahead]
    gain = np.cumsum(np.concatenate(([0.0], np.isin(own, other) - SHARED)))
    # For each start, the last end whose sum is not below the start's.
    reach = np.maximum.accumulate(gain[:back:-1])
    ends = len(gain) - 1 - np.searchsorted(reach, gain[: back + 1] - 1e-9)
    start = int(np.argmax(np.where(ends > back, ends - np.arange(back + 1), -1)))
    end = int(ends[start])
    if end - start < LEAST:
        return None
    one, two = set(own[start:end].tolist()), set(other[start:end].tolist())
    alike = len(one & two) / len(one | two)
    return (a + start, end - start, b + start, alike) if alike >= SIMILARITY else None


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i, j, texts, row in _runs(batch.column(1).to_numpy(zero_copy_only=False), batch.column(5)):
            part = batch.slice(i, j - i)
            ys = _shingles(texts)
            # Many texts may meet one, so their own words are cut into slices too.
            for a, b in slices(part.column(4)):
                some = part.slice(a, b - a)
                plain = (some.column(c).to_pylist() for c in range(4))
                for x, y, doc, other, links, skipped in zip(_shingles(some.column(4)), row[a:b], *plain, strict=True):
                    seen: list[tuple[int, int]] = []
                    for link in sorted(links, key=lambda n: (n["place"], n["place_y"])):
                        if any(s <= link["place"] < e for s, e in seen):
                            continue
                        if best := _stretch(x, skipped, ys[y], link):
                            start, size, start_y, alike = best
                            seen.append((start, start + size))
                            rows.append((doc, start, size + NGRAM - 1, other, start_y, alike))
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        names = [c.split()[0] for c in FOUND.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _FOUND, strict=True)], names)


_OWN = ("value", "doc", "place", "low", "high", "open")
CONTENTS = "part int, value bigint, doc bigint, place int, low int, high int, open boolean, shingles binary"
#: Shingles of a window that the other must have, if they hold a similar stretch.
LEAST_COMMON = math.ceil(SHARED * LEAST - 1e-6)


def _contents(parts: int):
    """Each window with its shingles, as fingerprints of four bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                lists = batch.column(0).slice(a, b - a)
                windows = lists.flatten()
                own = {c: windows.field(c) for c in _OWN}
                text = np.repeat(np.arange(b - a), pc.list_value_length(lists).to_numpy()).tolist()
                keys = [key.astype(np.uint32) for key in _shingles(batch.column(1).slice(a, b - a))]
                spans = zip(text, own["low"].to_pylist(), own["high"].to_pylist(), strict=True)
                part = own["value"].to_numpy().view(np.uint64) % np.uint64(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int32()), *own.values(), pa.array([keys[t][i:j].tobytes() for t, i, j in spans], pa.binary())],
                    ["part", *_OWN, "shingles"],
                )

    return run


def _matches(group: pd.DataFrame) -> Iterator[tuple]:
    """For each open window of one value, the first similar stretch in a text with a smaller id."""
    doc, low = group["doc"].to_numpy(), group["low"].tolist()
    ahead, size = (group["place"] - group["low"]).tolist(), (group["high"] - group["low"]).to_numpy()
    texts = group["shingles"].tolist()
    keys = [np.frombuffer(t, np.uint32) for t in texts]
    _, at, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    having = np.repeat(np.arange(len(doc)), size)[np.argsort(at, kind="stable")]
    pointer, begins = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(size))
    holders = lambda shingles: np.concatenate([having[pointer[k] : pointer[k + 1]] for k in shingles])
    for x in np.flatnonzero(group["open"]).tolist():
        before = int(np.searchsorted(doc, doc[x]))
        own = at[begins[x] : begins[x + 1]]
        own = own[np.argsort(count[own], kind="stable")]
        # A similar window has one of the rarest shingles, as it lacks too few for all of them.
        rare = len(own) - LEAST_COMMON + 1
        if holders(own[:rare]).min() >= before:
            continue
        common = np.bincount(holders(own), minlength=before)[:before]
        tried = set()
        for y in np.flatnonzero(common >= LEAST_COMMON).tolist():
            if (ahead[y], texts[y]) in tried:
                continue
            tried.add((ahead[y], texts[y]))
            link = {"place": ahead[x], "low": 0, "high": size[x], "place_y": ahead[y], "low_y": 0, "high_y": size[y]}
            if best := _stretch(keys[x], 0, keys[y], link):
                start, n, start_y, alike = best
                yield doc[x], low[x] + start, n + NGRAM - 1, doc[y], low[y] + start_y, alike
                break


def _compare(windows: pd.DataFrame) -> pd.DataFrame:
    windows = windows.sort_values(["value", "doc", "place"])
    groups = np.append(np.flatnonzero(_new(windows["value"].to_numpy())), len(windows))
    rows = [row for a, b in pairwise(groups) for row in _matches(windows.iloc[a:b])]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")])


def _untried(shared: DataFrame, found: DataFrame, docs: DataFrame, parts: int) -> DataFrame:
    """Passages of windows that ``found`` doesn't cover, in other texts than the first of their value."""
    spans = found.groupBy(F.col("doc_id").alias("doc")).agg(F.collect_list(F.struct("first_word", "n_words")).alias("spans"))
    covers = lambda s: (s["first_word"] <= F.col("place")) & (F.col("place") <= s["first_word"] + s["n_words"] - NGRAM)
    covered = F.coalesce(F.exists("spans", covers), F.lit(False))
    windows = shared.join(spans, "doc", "left").select(*WINDOW, ((F.col("earlier") > 1) & ~covered).alias("open"))
    windows = materialize(windows)
    last = windows.where("open").groupBy("value").agg(F.max("doc").alias("last"))
    rest = windows.join(last, "value").where("doc <= last").groupBy("doc").agg(F.collect_list(F.struct(*_OWN)).alias("windows"))
    again = (
        rest.join(docs.toDF("doc", "text"), "doc")
        .select("windows", "text")
        .mapInArrow(_contents(parts), CONTENTS)
        .groupBy("part")
        .applyInPandas(_compare, FOUND)
    )
    # Windows of one passage find it several times; stretches inside another of the same two texts say nothing new.
    order = Window.partitionBy("doc_id", "other_id").orderBy("first_word", F.desc("n_words"), "other_first_word")
    reach = F.max(F.col("first_word") + F.col("n_words")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return again.withColumn("reach", reach).where("reach is null or first_word + n_words > reach").drop("reach")


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more that nearly repeat one of a text with a smaller id.

    Needs doc_id and text.  Gives doc_id, first_word, n_words, other_id, other_first_word and
    similarity, words counted from 0.  Null texts and those under 50 words have none; rows
    without an id are left out.  Rows that repeat an id are one text, the greatest.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    total, most = (
        docs.groupBy("doc_id").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows")).agg(F.sum("bytes"), F.max("rows")).first()
    )
    if (most or 0) > 1:
        docs = docs.groupBy("doc_id").agg(F.max("text").alias("text"))
    parts = max(1, -(-(total or 0) // RANGE_BYTES))
    shared = materialize(docs.mapInArrow(_index(parts), ARRAYS).groupBy("part").applyInPandas(_shared, SHARED_WINDOWS))
    links = shared.where("earlier > 0").select(*_LINK)
    fields = [c for c in _LINK if not c.startswith("doc")]
    # Different hash functions may lead to different texts that hold the same passage, so all of a text's links count.
    pairs = links.groupBy("doc", "doc_y").agg(
        F.collect_list(F.struct(*fields)).alias("links"),
        F.min(F.col("place") - F.least(F.expr("place - low"), F.expr("place_y - low_y"))).alias("first"),
        F.max(F.col("place") + F.least(F.expr("high - place"), F.expr("high_y - place_y"))).alias("last"),
    )
    met = F.sum(F.size("links")).over(Window.partitionBy("doc"))
    pairs = materialize(pairs.withColumn("met", met).where(F.col("met") >= ENOUGH).drop("met"))
    # Only the words that links may need travel on: a long text can have many links.
    cut = F.arrow_udf(_cut, "string")
    found = materialize(
        pairs.join(docs.toDF("doc", "text_x"), "doc")
        .select("doc", "doc_y", "links", "first", cut("doc", "first", "last", "text_x").alias("text_x"))
        .join(docs.toDF("doc_y", "text_y"), "doc_y")
        .select("doc", "doc_y", "links", "first", "text_x", "text_y")
        .mapInArrow(_verify, FOUND)
    )
    return found.unionByName(_untried(shared, found, docs, parts * CONTENT_PARTS))
