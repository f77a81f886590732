"""Benchmark items that stand in training texts.

The items form an inverted index with BM25 weights, and every training passage is a
query against it.  An item's weights are divided by the score it must reach, so a
passage finds an item when its sum is 1 or more.  Items lie in blocks whose greatest
weight per word is known: a passage whose words cannot reach 1 with those is done
(block-max WAND), and only the items of the blocks that remain are scored.  What is
found is then verified: of the item's five-word sequences, the passage must hold four
fifths in the question and four fifths in the answer (the last sentence).

Passages are windows of twice the longest item, moved by half, so every item lies whole
in one.  Words are compared in lower case without punctuation.  Texts and items without
words match nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotwise.llm.words import Flat, flatten, grams, slices, words

K1, B = 1.2, 0.75
OVERLAP = 0.8
NGRAM = 5
BLOCKS = 64  # at most; a block has 16 items or more
ITEMS_PER_INDEX = 20_000  # more items take one pass over the texts for each further index

_alnum = [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]
BREAKS = np.ones(256, bool)
BREAKS[_alnum] = False


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after another."""
    skip = np.cumsum(size) - size
    return np.arange(size.sum()) + np.repeat(start - skip, size)


def _expand(pointer: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Postings of each term: row of ``terms`` and place in the posting arrays."""
    size = pointer[terms + 1] - pointer[terms]
    return np.repeat(np.arange(len(terms)), size), _ranges(pointer[terms], size)


@dataclass
class Index:
    """BM25 postings of benchmark items, by word and by word and block."""

    item_ids: list
    terms: np.ndarray
    pointer: np.ndarray
    item: np.ndarray
    weight: np.ndarray
    block_size: int
    block_weight: np.ndarray  # greatest weight of each word in each block
    parts: list  # per item: n, fingerprints of the question's and of the answer's word sequences
    window: int

    @classmethod
    def build(cls, item_ids: list, texts: list[str]) -> Index:
        lowered = pc.utf8_lower(pa.array(texts, pa.string()))
        flat, texts = flatten(lowered), lowered.to_pylist()
        w = words(flat, breaks=BREAKS)
        n = len(texts)
        length = np.bincount(w.text, minlength=n)
        terms, term = np.unique(w.key, return_inverse=True)
        pairs, count = np.unique(term * n + w.text, return_counts=True)
        term, item = pairs // n, pairs % n
        texts_with = np.bincount(term, minlength=len(terms))
        idf = np.log(1 + (n - texts_with + 0.5) / (texts_with + 0.5))
        norm = K1 * (1 - B + B * length[item] / max(length.mean() if n else 1, 1e-9))
        weight = idf[term] * count * (K1 + 1) / (count + norm)
        begins = np.concatenate(([0], np.cumsum(length)))
        parts = [
            _parts(texts[i], w.key[begins[i] : begins[i + 1]], w.start[begins[i] : begins[i + 1]] - flat.bounds[i])
            for i in range(n)
        ]
        own = np.bincount(item, weights=weight, minlength=n)
        of_word = weight[np.searchsorted(pairs, np.searchsorted(terms, w.key) * n + w.text)]
        lost = np.array([_most_lost(of_word[begins[i] : begins[i + 1]], *parts[i]) for i in range(n)])
        weight = weight / np.maximum(own - lost, 1e-6 * own)[item]
        size = max(16, -(-n // BLOCKS))
        greatest = np.zeros((len(terms), -(-n // size)), np.float32)
        np.maximum.at(greatest, (term, item // size), weight)
        pointer = np.searchsorted(term, np.arange(len(terms) + 1))
        return cls(
            item_ids, terms, pointer, item, weight, size, greatest, parts, 2 * int(length.max(initial=1))
        )

    def search(self, flat: Flat) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) of each verified passage."""
        w = words(flat, breaks=BREAKS)
        if not len(w.key) or not len(self.terms):
            return
        begins = np.concatenate(([0], np.cumsum(np.bincount(w.text, minlength=len(flat)))))
        at = np.minimum(np.searchsorted(self.terms, w.key), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == w.key)
        step = self.window // 2
        # A passage's number counts half windows; each word lies in two passages.
        halves = -(-np.diff(begins) // step) + 1
        base = np.cumsum(halves) - halves
        half = base[w.text[known]] + (known - begins[w.text[known]]) // step
        known_term = at[known]

        # What each passage can reach in each block; a repeated word counts again, which only loosens the bound.
        new = np.flatnonzero(np.diff(half, prepend=-1))
        if not len(new):
            return
        reach = np.zeros((halves.sum() + 2, self.block_weight.shape[1]), np.float32)
        reach[half[new] + 1] = np.add.reduceat(self.block_weight[known_term], new)
        is_open = reach[1:] + reach[:-1] >= 1 - 1e-4  # by passage and block
        some = is_open.any(1)
        first, second = some[half], some[half + 1]
        pairs = np.concatenate((half[first], half[second] + 1)) * len(self.terms)
        pairs = np.unique(pairs + np.concatenate((known_term[first], known_term[second])))
        passage, term = pairs // len(self.terms), pairs % len(self.terms)
        row, post = _expand(self.pointer, term)
        keep = is_open[passage[row], self.item[post] // self.block_size]
        found, score = self._reach(passage[row[keep]], self.item[post[keep]], self.weight[post[keep]])
        for key, value in zip(found.tolist(), score.tolist(), strict=True):
            passage_, item = key >> 32, key & 0xFFFFFFFF
            text = int(np.searchsorted(base, passage_, "right")) - 1
            end = begins[text] + (passage_ - base[text] + 1) * step
            a, b = max(begins[text], end - self.window), min(begins[text + 1], end)
            n, question, answer = self.parts[item]
            here, _ = grams(w.key[a:b], w.text[a:b], n)
            shares = [np.isin(part, here).mean() if len(part) else 1.0 for part in (question, answer)]
            if min(shares) >= OVERLAP:
                yield text, item, value, float(shares[0]), float(shares[1])

    @staticmethod
    def _reach(passage: np.ndarray, other: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (passage, other) whose weights sum to 1 or more."""
        keys, at = np.unique(passage << 32 | other, return_inverse=True)
        total = np.bincount(at, weights=weight, minlength=len(keys))
        return keys[total >= 1 - 1e-9], total[total >= 1 - 1e-9]


def _parts(text: str, key: np.ndarray, start: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """An item's word sequences, those that reach into the last sentence apart from the others."""
    n = max(1, min(NGRAM, len(key)))
    ends = [len(text[: m.end()].encode()) for m in re.finditer(r"[.?!]\s+(?=\w)", text)]
    answer = int(np.searchsorted(start, ends[-1])) if ends else len(key) * 2 // 3
    found, first = grams(key, np.zeros(len(key), np.int64), n)
    late = first + n > answer
    return n, found[~late], found[late]


def _most_lost(weight: np.ndarray, n: int, question: np.ndarray, answer: np.ndarray) -> float:
    """The greatest weight of words that a copy can lack and still hold enough word sequences.

    ``best[r, m]`` is that weight when m sequences are broken and the last missing word is r
    words back (n or more: as if none was).  A word breaks the sequences that hold it, but for
    those that the last missing word has broken already.
    """
    spare = sum(int((1 - OVERLAP) * len(part) + 1e-9) for part in (question, answer))
    count = len(weight) - n + 1
    best = np.full((n + 1, spare + 1), -np.inf)
    best[n, 0] = 0.0
    for i, value in enumerate(weight):
        after = np.full_like(best, -np.inf)
        after[2:] = best[1:-1]
        after[n] = np.maximum(after[n], best[n])
        for back in range(1, n + 1):
            broken = min(i, count - 1) - max(0, i - n + 1, i - back + 1 if back < n else 0) + 1
            broken = max(broken, 0)
            if broken <= spare:
                after[1, broken:] = np.maximum(after[1, broken:], best[back, : spare + 1 - broken] + value)
        best = after
    return float(best.max())


HIT = "struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>"
_HIT = pa.struct(
    [("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]
)


def leaked_items(text: Column, index: Index) -> Column:
    """The items found in each text, each once with its best passage."""

    @F.arrow_udf(f"array<{HIT}>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found: list[dict] = [{} for _ in range(len(texts))]
            for a, b in slices(texts):
                for row, item, *values in index.search(flatten(pc.utf8_lower(texts.slice(a, b - a)))):
                    found[a + row][item] = max(values, found[a + row].get(item, values))
            yield pa.array(
                [[(index.item_ids[i], *v) for i, v in sorted(hits.items())] for hits in found], pa.list_(_HIT)
            )

    return run(text)


def indexes(benchmark: DataFrame, per_index: int = ITEMS_PER_INDEX) -> Iterator[Index]:
    """Indexes over all items with text; a larger benchmark takes several."""
    items = benchmark.select("item_id", "text").where("text is not null")
    parts = max(1, -(-items.count() // per_index))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield Index.build([r.item_id for r in rows], [r.text for r in rows])


def with_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "leaks") -> DataFrame:
    """``docs`` with an array of the benchmark items found in each text; an own column of that name is replaced."""
    found = [leaked_items(F.col("text"), index) for index in indexes(benchmark)]
    return docs.withColumn(column, F.concat(*found))
