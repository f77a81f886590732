"""Ids and counts against the tokenizers library, on made-up texts with odd characters."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plotwise.llm import bpe, token_counts

PARTS = ["a", "the", " ", "  ", "\n", "'s", "'LL", "!", "<|", "<|endoftext|>", "<|startoftext|>", "É", "ΑΣ", "中", "😀", "١", "²", "\x85", "x" * 90]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    return ["", "ab" * 3000, *("".join(draw.choices(PARTS, k=draw.randint(0, 60))) for _ in range(400))]


def vocabulary(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_ids_and_decoding_match_the_library(texts):
    path, library = vocabulary("word_bpe_49k.json")
    coder = bpe.Encoder(open(path, encoding="utf-8").read())
    for text, (n, ids, decoded) in zip(texts, coder.encode(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert (n, ids) == (len(want), " ".join(map(str, want))), repr(text)
        assert decoded == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize(("chunk", "overlap"), [(130, 10), (300, 70), (65_536, 1_024)])
def test_spliced_counts_match_the_library(texts, chunk, overlap):
    path, library = vocabulary("byte_bpe_50k.json")
    counter = token_counts.Counter(open(path, encoding="utf-8").read())
    for text in texts:
        assert counter.total(text, chunk, overlap) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_columns_take_null_and_empty_texts(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a b",)], "text string")
    count = token_counts.token_counts(F.col("text"), vocabulary("byte_bpe_50k.json")[0])
    tokens = bpe.tokens(F.col("text"), vocabulary("word_bpe_49k.json")[0])
    rows = docs.select(count.alias("n"), tokens.alias("t")).collect()
    assert [r["n"] for r in rows] == [0, 0, 2]
    assert [len(r["t"]["ids"]) for r in rows] == [0, 0, 2]
