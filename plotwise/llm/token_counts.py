"""Token counts of texts of any length, by overlapping chunks.

A long text is encoded in chunks that overlap.  Two neighbouring chunks are spliced
at a place where both start a word: from there on the split into words depends only
on what follows, so both go on alike.  Words near a chunk's end may be cut short and
are not trusted.  When the chunks share no such place, the overlap doubles, at worst
until the chunk holds the rest of the text.

A null text is empty: 0 bytes, 0 tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from plotwise.llm.bpe import CACHED_WORDS, STEP, Merger, Splitter

CHUNK = 65_536
OVERLAP = 1_024
#: No decision about a word looks further ahead: the longest special string is shorter, contractions and spaces need less.
MARGIN = 64


def word_pattern(special: list[str]) -> str:
    """Byte-level vocabularies' words, which stop where a special string begins."""
    mark, ends = r"[^\p{White_Space}\p{L}\p{N}]", r"(?![^\p{White_Space}])"
    names = [re.escape(s) for s in special]
    if names:
        mark, ends = rf"(?:(?!{'|'.join(names)}){mark})", rf"(?:{ends}|(?={'|'.join(names)}))"
    words = [r"'(?:[stmd]|re|ve|ll)", r" ?[\p{L}]+", r" ?[\p{N}]+", rf" ?{mark}+", rf"[\p{{White_Space}}]+{ends}"]
    return "|".join([*names, *words, r"[\p{White_Space}]+"])


class Counter:
    """Counts the tokens of words under one byte-level vocabulary."""

    def __init__(self, file: str):
        spec = json.loads(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        if max(map(len, self.special), default=0) >= MARGIN:
            raise ValueError(f"special strings of {MARGIN} or more characters are not supported")
        self.merger = Merger(spec["model"]["vocab"], spec["model"]["merges"])
        self.words = Splitter(word_pattern(self.special))
        self.known = dict.fromkeys(self.special, 1)

    def learn(self, words: set[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known = dict.fromkeys(self.special, 1)
        new = list(words - self.known.keys())
        self.known.update(zip(new, map(len, self.merger.encode([w.encode() for w in new])), strict=True))

    def count(self, words: list[str]) -> int:
        try:
            return sum(map(self.known.__getitem__, words))
        except KeyError:
            self.learn(set(words))
            return sum(map(self.known.__getitem__, words))

    def encode(self, text: str) -> tuple[list[str], np.ndarray]:
        """The words of a chunk and where each starts."""
        words = self.words(text)
        starts = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        return words, np.concatenate(([0], starts[:-1])) if len(words) else starts

    def total(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        """Tokens of a whole text."""
        total, at = 0, 0
        words, starts = self.encode(text[:chunk])
        end = chunk
        while end < len(text):
            wide = overlap
            while True:
                begin = max(at, end - wide)
                if begin == at:  # no common start in the whole chunk: encode a longer one
                    end = min(len(text), end + (end - at))
                    words, starts = self.encode(text[at:end])
                    joint = None
                    break
                stop = min(len(text), begin + chunk + wide)
                later, later_starts = self.encode(text[begin:stop])
                both = np.intersect1d(starts + at, later_starts + begin, assume_unique=True)
                # The later chunk's own first start is only where it was cut.
                both = both[(both > begin) & (both <= end - MARGIN)]
                if len(both):
                    joint = int(both[-1])
                    break
                wide *= 2
            if joint is None:
                continue
            total += self.count(words[: int(np.searchsorted(starts + at, joint))])
            skip = int(np.searchsorted(later_starts + begin, joint))
            words, starts, at, end = later[skip:], later_starts[skip:] + begin - joint, joint, stop
        return total + self.count(words)

    def totals(self, texts: list[str]) -> list[int]:
        """Tokens of each text.  New words of the short texts are encoded together."""
        short = {i: self.words(t) for i, t in enumerate(texts) if len(t) <= CHUNK}
        self.learn(set().union(*short.values()))
        return [self.count(short[i]) if i in short else self.total(t) for i, t in enumerate(texts)]


@lru_cache(maxsize=2)
def counter(file: str) -> Counter:
    return Counter(file)


def token_counts(text: Column, path: str) -> Column:
    """Number of tokens of each text under the vocabulary file at ``path``."""
    file = Path(path).read_text(encoding="utf-8")

    @arrow_udf("bigint")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = counter(file)
        for texts in batches:
            totals = []
            for at in range(0, len(texts), STEP):
                totals += count.totals([t or "" for t in texts[at : at + STEP].to_pylist()])
            yield pa.array(totals, pa.int64())

    return run(text)
