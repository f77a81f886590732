"""Quality rules: fixed limits first, then robust multivariate outliers.

Each text becomes a few counts.  Texts with too few words or too much repetition fail
at once.  The counts of the rest become a vector of transformed rates, and a minimum
covariance determinant estimate per language and source tells how far a vector lies
from the bulk.  Texts beyond a cut-off distance are rejected.

The estimate starts from medians and quartile ranges.  Each step keeps the
three quarters of a group's vectors that lie nearest and takes their mean and
covariance.  Distances are counted in fine classes, so a step is one aggregate whatever
the group's size, and a group with a third of all rows needs no task of its own.  Sources
with few texts share one estimate per language.

A null text is empty, and a null language or source is a group like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotwise.llm.words import SPACE, fingerprints, flatten, grams, mix, slices, words
from plotwise.session import materialize

MIN_WORDS = 20
MAX_REPEATED = 0.30
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MARKS = np.isin(np.arange(256), list(b"!?;:^~=+_@\\/{}[]"))
UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")
RATES = 4
STEPS = 4
BULK = 0.75
MIN_GROUP = 200
#: Groups that may be sent to every task (under 300 bytes each); more take a shuffle.
SENT_GROUPS = 50_000
#: Cut-off as a normal quantile, turned into one of the distance's chi-square law.
CUT_OFF = 5.0
#: Least standard deviation of a rate, so that a rate most texts share exactly doesn't reject the rest.
LEAST_SPREAD = 0.05


def _repeats(text: np.ndarray, key: np.ndarray) -> np.ndarray:
    """For each row in order of (text, key): the key's place in the run of equal keys."""
    both = mix(key + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    again, shared = np.zeros(len(key), np.int8), np.zeros(len(key), bool)
    again[order[1:][same]] = 1
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return again + 2 * shared.astype(np.int8)  # bit 0: seen before; bit 1: occurs twice or more


def counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text."""
    flat = flatten(texts)
    n, data = len(flat), flat.data
    w = words(flat)
    inside = ~SPACE[data]
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    line_text = np.searchsorted(flat.bounds, starts, "right") - 1
    filled = np.add.reduceat(inside, starts, dtype=np.int64) > 0 if len(starts) else np.zeros(0, bool)
    line = fingerprints(data, starts)[filled]
    old_line = _repeats(line_text[filled], line) & 1
    key, first = grams(w.key, w.text, 8)
    again = first[_repeats(w.text[first], key) >= 2]
    covered = np.zeros(len(w.key) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + 8, -1)
    repeated = np.cumsum(covered)[:-1] > 0
    return {
        "n_words": np.bincount(w.text, minlength=n),
        "word_chars": flat.count(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": flat.count(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_text[filled], weights=old_line, minlength=n).astype(np.int64),
        "n_repeat_words": np.bincount(w.text[repeated], minlength=n),
        "n_upper": flat.count(UPPER[data]),
        "n_marks": flat.count(MARKS[data]),
    }


def _count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = [counts(texts.slice(a, b - a)) for a, b in slices(texts)]
        yield pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[c] for p in parts]) if parts else [], pa.int64()) for c in COUNTS], list(COUNTS)
        )


def text_counts(text: Column) -> Column:
    """A struct of the counts of each text."""
    return F.arrow_udf(_count_batches, "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">")(text)


def _rates() -> list[Column]:
    """Rates on scales where ordinary texts spread evenly; one count is added so that short texts don't stand out."""
    chars, n = F.col("word_chars"), F.col("n_words")
    share = lambda part, whole: F.asin(F.sqrt(F.least(F.lit(1.0), part / (whole + 50))))
    return [
        F.log((chars + 250) / (n + 50)),
        share(F.col("n_symbols"), chars),
        share(F.col("n_upper"), chars),
        share(F.col("n_marks"), chars),
    ]


def _distance(x: Column, centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance; ``inverse`` holds the inverse covariance row by row."""
    d = [x[i] - centre[i] for i in range(RATES)]
    return reduce(
        lambda a, b: a + b, [d[i] * d[j] * inverse[i * RATES + j] for i in range(RATES) for j in range(RATES)]
    )


GROUP = ("lang_group", "source_group")
ESTIMATE = "lang_group string, source_group string, centre array<double>, inverse array<double>, scale double"


def _inverse(covariance: np.ndarray) -> np.ndarray:
    return np.linalg.inv(covariance + np.eye(RATES) * LEAST_SPREAD**2)


def _sent(groups: DataFrame) -> DataFrame:
    """One row per group, written out, and marked for sending where its size allows."""
    groups = materialize(groups)
    return F.broadcast(groups) if groups.count() <= SENT_GROUPS else groups


def _step(key: tuple, classes: pd.DataFrame) -> pd.DataFrame:
    """Mean and covariance of the nearest part of one group, from sums per distance class."""
    classes = classes.sort_values("distance_class")
    n = classes["n"].to_numpy()
    last = int(np.searchsorted(np.cumsum(n), BULK * n.sum()))
    near = classes.iloc[: last + 1]
    total = near["n"].sum()
    mean = near[[f"s{i}" for i in range(RATES)]].sum().to_numpy() / total
    square = near[[f"q{i}{j}" for i in range(RATES) for j in range(RATES)]].sum().to_numpy().reshape(RATES, RATES)
    middle = int(np.searchsorted(np.cumsum(n), n.sum() / 2))
    typical = 2.0 ** (classes["distance_class"].iloc[middle] / 8)
    inverse = _inverse(square / total - np.outer(mean, mean))
    return pd.DataFrame([[*key, mean, inverse.ravel(), typical]], columns=[c.split()[0] for c in ESTIMATE.split(", ")])


def chi_square(z: float, k: int) -> float:
    """Wilson and Hilferty's quantile of the chi-square law with k degrees of freedom."""
    return k * (1 - 2 / (9 * k) + z * (2 / (9 * k)) ** 0.5) ** 3


def robust_distances(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """Adds ``distance``: squared, scaled so that its group's median is that of the chi-square law.

    ``vectors`` has the group columns and ``x``, an array of rates.
    """
    q = lambda i: F.percentile_approx(F.col("x")[i], F.lit([0.25, 0.5, 0.75]), F.lit(1000))
    start = vectors.groupBy(*GROUP).agg(*[q(i).alias(f"p{i}") for i in range(RATES)])
    spread = lambda i: F.pow((F.col(f"p{i}")[2] - F.col(f"p{i}")[0]) / 1.349, 2) + LEAST_SPREAD**2
    estimate = start.select(
        *GROUP,
        F.array(*[F.col(f"p{i}")[1] for i in range(RATES)]).alias("centre"),
        F.array(*[1 / spread(i) if i == j else F.lit(0.0) for i in range(RATES) for j in range(RATES)]).alias("inverse"),
        F.lit(1.0).alias("scale"),
    )
    distance = _distance(F.col("x"), F.col("centre"), F.col("inverse"))
    x = [F.col("x")[i] for i in range(RATES)]
    for _ in range(steps):
        sums = (
            vectors.join(_sent(estimate), list(GROUP))
            .withColumn("distance_class", F.floor(8 * F.log2(distance + 1e-6)))
            .groupBy(*GROUP, "distance_class")
            .agg(
                F.count("*").alias("n"),
                *[F.sum(x[i]).alias(f"s{i}") for i in range(RATES)],
                *[F.sum(x[i] * x[j]).alias(f"q{i}{j}") for i in range(RATES) for j in range(RATES)],
            )
        )
        estimate = sums.groupBy(*GROUP).applyInPandas(_step, ESTIMATE)
    return vectors.join(_sent(estimate), list(GROUP)).withColumn(
        "distance", distance * chi_square(0, RATES) / F.greatest(F.col("scale"), F.lit(chi_square(0, RATES)))
    )


def quality_rules(docs: DataFrame, cut_off: float = CUT_OFF) -> DataFrame:
    """doc_id, the counts, ``base_failed``, ``kept`` and ``distance`` for each row of ``docs``.

    Needs doc_id, text, lang and source; other columns are ignored.  ``distance`` is null
    where the fixed limits already failed.
    """
    counted = materialize(
        docs.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("c")).select(
            "doc_id", F.coalesce("lang", F.lit("")).alias("lang_group"), F.coalesce("source", F.lit("")).alias("own"), "c.*"
        )
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > round(100 * MAX_REPEATED) * F.col("n_words")
    )
    small = (
        counted.where(~failed).groupBy("lang_group", "own").count().where(F.col("count") < MIN_GROUP).drop("count")
    )
    grouped = counted.join(_sent(small.withColumn("few", F.lit(True))), ["lang_group", "own"], "left").select(
        "doc_id", *COUNTS, "lang_group", F.when(F.col("few"), "").otherwise(F.col("own")).alias("source_group"),
        failed.alias("base_failed"), F.array(*_rates()).alias("x"),
    )
    good = robust_distances(grouped.where(~F.col("base_failed")))
    bad = grouped.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    columns = ["doc_id", *COUNTS[:5], "base_failed", "distance"]
    return (
        good.select(*columns)
        .unionByName(bad.select(*columns))
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= chi_square(cut_off, RATES), F.lit(False)))
        .select(*columns[:-1], "kept", "distance")
    )
