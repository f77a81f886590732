"""Quality rules and classifier against plain Python on small made-up texts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from plotwise.llm import quality_model, quality_rules, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines, copies = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            copies += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated)


def test_counts_match_plain_python():
    rng = np.random.default_rng(5)
    texts = [None, "", " \n\n", "é", "a\x0bb\x1cc", "x y\nx y\n x y\nx y", "w " * 40, "1 2 3 4 5 6 7 8 " * 2]
    texts += ["".join(rng.choice(list("ab \n#|é"), rng.integers(0, 200))) for _ in range(200)]
    got = quality_rules.counts(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert tuple(int(got[c][i]) for c in quality_rules.COUNTS[:5]) == plain_counts(text), repr(text)


def test_outliers_are_rejected_and_ordinary_texts_kept(spark):
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("etaoinshr"), rng.integers(2, 9)))
    rows = [(i, " ".join(word() for _ in range(120)), "en", f"s{i % 3}", "clash") for i in range(300)]
    rows += [(1000 + i, " ".join(word() + "***" for _ in range(120)), "en", "s0", "clash") for i in range(5)]
    rows += [(2000, None, None, None, None), (2001, "too short", "en", None, ""), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    out = quality_rules.quality_rules(docs).collect()
    assert len(out) == len(rows)
    kept = {r["doc_id"]: r["kept"] for r in out}
    assert all(kept[i] for i in range(300))
    assert not any(kept[i] for i in [*range(1000, 1005), 2000, 2001])
    assert quality_rules.quality_rules(docs.limit(0)).collect() == []


def test_classifier_on_held_out_texts(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/../sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{sf_small}/../sf0.01/labels.parquet")
    model = quality_model.train(docs, labels)
    score = quality_model.quality_score(F.col("text"), model)
    rows = (
        docs.join(labels, "doc_id").where(quality_model.held_out(F.col("doc_id"))).select(score.alias("s"), "quality").collect()
    )
    right = np.mean([(r["s"] >= 0.7) == bool(r["quality"]) for r in rows])
    assert right > 0.9
    odd = spark.createDataFrame([(None,), ("",), ("a" * 100_000,)], "text string").select(score.alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in odd)
    assert quality_model.fit([], np.zeros(0)).score(["a"])[0] == 0.5


def test_very_long_words_keep_their_own_fingerprints():
    """Words that differ only by an exchange of two distant letters."""
    a, b = "a" * 70_000 + "b" + "a" * 70_000, "a" * (70_000 - 65_536) + "b" + "a" * (70_000 + 65_536)
    found = words.words(words.flatten(pa.array([a, b, a])))
    assert found.key[0] == found.key[2] != found.key[1]
