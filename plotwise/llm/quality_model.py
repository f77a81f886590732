"""A quality classifier: random-indexing word vectors and a small network.

Each training text gets a sparse random vector, and a word's vector is the sum of
those of the texts that use it, so words of like texts get like vectors.  A text is
the mean of its words' vectors, rare words first.  A network with one hidden layer
turns that into a probability, whose temperature is set on texts kept aside.  Words
count in lower case; marks, capitals, digits and words said twice in a row are words too.

Training uses at most ``MAX_ROWS`` labelled texts of at most ``MAX_CHARS`` characters;
scoring covers every whole text.  A null or empty text gets the score of no words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ROWS = 4_000
MAX_CHARS = 40_000
DIMENSIONS = 64
MARKS_SET = 8  # signs in a text's random vector
HIDDEN = 24
LEAST_TEXTS = 4  # a word in fewer training texts has no vector
THRESHOLD = 0.7

_WORD = re.compile(r"\w+|[^\w\s]+")


def vocabulary_counts(text: str) -> Counter:
    """How often each word stands in a text, with the added words for its form."""
    words = _WORD.findall(text)
    found: Counter = Counter()
    capitals = 0
    for word, n in Counter(words).items():
        found[word.lower()] += n
        if word.isupper() and len(word) > 1:
            capitals += n
    again = sum(map(eq, words, islice(words, 1, None)))
    found["<capitals>"], found["<again>"], found["<words>"] = capitals, again, len(words)
    return found


@dataclass
class Model:
    """Word vectors and network weights; a few MB, whatever the corpus."""

    words: dict[str, int]
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def pool(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.vectors.shape[1]))
        for i, text in enumerate(texts):
            found = vocabulary_counts(text)
            total = max(1, found["<words>"])
            at, n = [], []
            for word, count in found.items():
                if (k := self.words.get(word)) is not None:
                    at.append(k)
                    n.append(count)
            if at:
                out[i] = np.asarray(n, float) @ self.vectors[at] / total
        return out

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        x = np.clip((pooled - self.centre) / self.spread, -8, 8)
        hidden = np.tanh(_with_one(x) @ self.first)
        return (_with_one(hidden) @ self.second)[:, 0]

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text."""
        return 1 / (1 + np.exp(-self.logits(self.pool(texts)) / self.temperature))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def word_vectors(texts: list[str], rng: np.random.Generator) -> tuple[dict[str, int], np.ndarray]:
    """Random-indexing vectors of the words that enough texts use, weighted by rarity."""
    found = [vocabulary_counts(t) for t in texts]
    in_texts = Counter(word for counts in found for word in counts if counts[word])
    words = {w: i for i, w in enumerate(sorted(w for w, n in in_texts.items() if n >= LEAST_TEXTS))}
    vectors = np.zeros((len(words), DIMENSIONS))
    for counts in found:
        index = np.zeros(DIMENSIONS)
        index[rng.choice(DIMENSIONS, MARKS_SET, replace=False)] = rng.choice([-1.0, 1.0], MARKS_SET)
        vectors[[words[w] for w, n in counts.items() if n and w in words]] += index
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
    rarity = np.array([np.log(1 + len(texts) / in_texts[w]) for w in words])
    return words, vectors * rarity[:, None]


def fit(texts: list[str], labels: np.ndarray, steps: int = 600, seed: int = 7) -> Model:
    """Train on all texts but a fifth, which sets the temperature."""
    rng = np.random.default_rng(seed)
    words, vectors = word_vectors(texts, rng)
    model = Model(words, vectors, np.zeros(DIMENSIONS), np.ones(DIMENSIONS), *_start(rng))
    pooled = model.pool(texts)
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: the one label's side
        model.first[:] = 0
        model.second[:] = 0
        model.second[-1] = 4.0 * (2 * labels[0] - 1) if len(labels) else 0.0
        return model
    model.centre, model.spread = pooled.mean(0), pooled.std(0) + 1e-6
    aside = rng.random(len(texts)) < 0.2
    x, y = np.clip((pooled - model.centre) / model.spread, -8, 8)[~aside], labels[~aside].astype(float)
    weights = [model.first, model.second]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-3), 0.5 / max(1 - y.mean(), 1e-3))
    for step in range(1, steps + 1):
        inputs = _with_one(x)
        hidden = np.tanh(inputs @ weights[0])
        p = 1 / (1 + np.exp(-(_with_one(hidden) @ weights[1])[:, 0]))
        error = ((p - y) * weight / len(y))[:, None]
        slopes = [inputs.T @ (error @ weights[1][:-1].T * (1 - hidden**2)), _with_one(hidden).T @ error]
        for w, slope, (m, v) in zip(weights, slopes, moments, strict=True):
            slope = slope + 1e-4 * w
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if aside.any():
        logits, truth = model.logits(pooled[aside]), labels[aside]
        sign = np.where(truth == 1, 1.0, -1.0)
        model.temperature = float(
            min(np.geomspace(0.5, 8, 30), key=lambda t: np.logaddexp(0, -sign * logits / t).mean())
        )
    return model


def _start(rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    return rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS + 1, HIDDEN)), rng.normal(0, HIDDEN**-0.5, (HIDDEN + 1, 1))


def held_out(doc_id: Column) -> Column:
    """The quarter of the ids whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, max_chars: int = MAX_CHARS) -> Model:
    """Fit on a bounded sample of labelled texts, chosen by a hash of the id.

    Rows without text, id or label don't take part; nor do held-out ids.
    """
    label = labels.select(F.col("doc_id"), F.col("quality").cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & ~F.coalesce(held_out(F.col("doc_id")), F.lit(True))
    )
    # Twice the rows are drawn, for those that have no text or too long a one.
    drawn = label.groupBy("doc_id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * max_rows)
    rows = (
        docs.select("doc_id", "text")
        .where(F.length("text").between(1, max_chars))
        .join(F.broadcast(drawn), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
        .limit(max_rows)
        .toPandas()
    )
    return fit(rows["text"].tolist(), rows["label"].to_numpy())


def quality_score(text: Column, model: Model) -> Column:
    """Probability between 0 and 1 that a text has good quality."""

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [model.score([t or "" for t in texts[a : a + 256].to_pylist()]) for a in range(0, len(texts), 256)]
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return run(text)
