"""Encoding and decoding with a byte-pair vocabulary file, many words at a time.

Distinct words are merged together: their symbols lie in one flat array, each round
looks up every neighbouring pair by binary search over the sorted pair keys, and each
word merges its lowest-ranked pair.  Rounds end when no word has a pair left.  The
file is read on the driver (a few MB) and travels with the task.

Covers vocabularies whose words end in a suffix, with normalisation to composed
lower-case text and a split by pattern.  Special strings in a text become their own
ids.  A null text is empty and has no ids.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CACHED_WORDS = 400_000  # a full cache is emptied, which costs time but changes nothing


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


#: Letters, numbers and white space among the first 256 code points, for texts that have no others.
LATIN = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ÿ", r"\p{N}": "0-9²³¹¼½¾", r"\p{White_Space}": r"\t-\r \x85\xa0"}


class Splitter:
    """Finds the words of a pattern; its character classes must stand in brackets.

    Texts within the first 256 code points take an equal pattern for the faster
    standard matcher.
    """

    def __init__(self, pattern: str):
        self.wide = regex.compile(pattern).findall
        for name, members in LATIN.items():
            pattern = pattern.replace(name, members)
        self.latin = re.compile(pattern).findall

    def __call__(self, text: str) -> list[str]:
        if not text.isascii():
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                return self.wide(text)
        return self.latin(text)


class Merger:
    """Merges of one vocabulary as sorted arrays."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str = ""):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left, right, into = (
            np.array([vocab[x] for x in xs], np.int64) for xs in zip(*((a, b, a + b) for a, b in pairs), strict=True)
        )
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank, self.into = keys[order], order, into[order]
        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars], np.int64)
        self.last = np.array([vocab[c + suffix] for c in chars], np.int64)

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word."""
        if not words:
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, word = self.inner[data], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes)[sizes > 0] - 1
        symbols[ends] = self.last[data[ends]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        none = len(self.keys)
        while len(symbols) > 1:
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), none - 1)
            rank = np.where((self.keys[at] == pair) & (word[:-1] == word[1:]), self.rank[at], none)
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            rank = np.append(rank, none)
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            finished = lowest == none
            if finished.any():
                done.append((word[finished], symbols[finished]))
            hit = (rank == lowest) & ~finished
            # In a run of equal symbols, pairs overlap; every other one merges.
            spots = np.flatnonzero(hit)
            if len(spots):
                opens = np.concatenate(([True], np.diff(spots) > 1))
                run = np.maximum.accumulate(np.where(opens, spots, 0))
                hit[spots[(spots - run) % 2 == 1]] = False
                spots = np.flatnonzero(hit)
                symbols[spots] = self.into[at[spots]]
            keep = ~finished
            keep[spots + 1] = False
            symbols, word = symbols[keep], word[keep]
        done.append((word, symbols))
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        flat, ends = symbols[order].tolist(), np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


class Encoder:
    """Texts to ids and back, as the vocabulary file describes."""

    def __init__(self, file: str):
        spec = json.loads(file)
        model = spec["model"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.merger = Merger(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = Splitter(split.replace(r"\s", r"\p{White_Space}"))
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.forget()

    def forget(self) -> None:
        """Start the word lists with the special strings alone."""
        self.ids = {text: str(i) for text, i in self.special.items()}
        self.decoded = {text: text for text in self.special}

    def split(self, text: str) -> list[str]:
        """The words of a text; special strings are words of their own."""
        out: list[str] = []
        for i, part in enumerate(self.cut.split(text)):
            if i % 2:
                out.append(part)
            elif part:
                # A capital sigma becomes the plain small one wherever it stands.
                out += self.words(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def learn(self, words: set[str]) -> None:
        new = list(words - self.ids.keys())
        for word, ids in zip(new, self.merger.encode([w.encode() for w in new]), strict=True):
            self.ids[word] = " ".join(map(str, ids))
            self.decoded[word] = " ".join(map(self.token.__getitem__, ids))

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """For each text: how many ids, the ids and the decoded text, joined by spaces."""
        split = [self.split(t) for t in texts]
        if len(self.ids) > CACHED_WORDS:
            self.forget()
        self.learn(set().union(*split))
        for words in split:
            ids = " ".join(map(self.ids.__getitem__, words))
            yield ids.count(" ") + bool(ids), ids, " ".join(map(self.decoded.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(file: str) -> Encoder:
    """One encoder per vocabulary and Python worker."""
    return Encoder(file)


STEP = 256  # texts encoded together


def _by_text(path: str, kind: str, make) -> Column:
    file = Path(path).read_text(encoding="utf-8")

    @arrow_udf(kind)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = encoder(file)
        try:
            for texts in batches:
                rows = []
                for at in range(0, len(texts), STEP):
                    rows += map(make, coder.encode([t or "" for t in texts[at : at + STEP].to_pylist()]))
                yield pa.array(rows, KINDS[kind])
        finally:
            coder.forget()  # the worker goes on to other jobs, which need the memory

    return run


DIGESTS = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"
TOKENS = "struct<ids:array<int>,decoded:string>"
KINDS = {
    DIGESTS: pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]),
    TOKENS: pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())]),
}


def token_digests(text: Column, path: str) -> Column:
    """Count of ids, and SHA-256 of the ids and of the decoded text."""

    def digest(row: tuple[int, str, str]) -> dict:
        n, ids, decoded = row
        return {
            "n_tokens": n,
            "ids_sha256": sha256(ids.encode()).hexdigest(),
            "decoded_sha256": sha256(decoded.encode()).hexdigest(),
        }

    return _by_text(path, DIGESTS, digest)(text)


def tokens(text: Column, path: str) -> Column:
    """The ids of each text and the text they decode to."""
    return _by_text(path, TOKENS, lambda r: {"ids": [int(i) for i in r[1].split()], "decoded": r[2]})(text)
