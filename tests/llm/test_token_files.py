"""Token files: exact round trips of made-up ids and texts, damage, and order."""

import os
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from plotwise.llm import id_coder, jobs, token_files


@pytest.mark.parametrize("ids", [
    np.zeros(0, int), np.array([7]), np.zeros(20_000, int), np.arange(id_coder.BLOCK + 1), np.arange(9_000) % 3,
    np.random.default_rng(1).integers(0, 1 << 20, 10_000), np.random.default_rng(2).geometric(0.01, 30_000),
])
def test_shards_hold_ids_exactly(ids):
    ids = ids.astype(np.uint32)
    keys, sizes = np.array([3, 4]), np.array([len(ids) // 3, len(ids) - len(ids) // 3])
    part, number, keys2, sizes2, ids2 = token_files.unpack(token_files.pack(5, 6, keys, sizes, ids) + b"\n")
    assert (part, number, keys2.tolist(), sizes2.tolist()) == (5, 6, [3, 4], sizes.tolist())
    assert (ids2 == ids).all() and len(ids2) == len(ids)


def test_repeated_ids_take_little_room_and_damage_is_found():
    ids = np.tile(np.random.default_rng(3).integers(0, 40_000, 500), 40).astype(np.uint32)
    data = token_files.pack(0, 0, np.array([1]), np.array([len(ids)]), ids)
    assert len(data) < len(ids) * 2 / 5
    for at in (40, len(data) // 2, len(data) - 50):
        broken = bytearray(data)
        broken[at] ^= 16
        with pytest.raises(ValueError, match="damaged"):
            token_files.unpack(bytes(broken))


def test_documents_are_read_back_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 50)
    texts = ["", None, "One two, three!", "one TWO # three", "<|endoftext|> ends", "É " * 40, "x" * 5000, "中文 '' 's 12"] * 30
    docs = spark.createDataFrame([(7 * i % 1009, t, "n") for i, t in enumerate(texts)], "doc_id bigint, text string, key string")
    docs.repartition(5).write.parquet(f"{tmp_path}/a/documents.parquet")
    out = jobs.write_token_files(spark, f"{tmp_path}/a").orderBy("start").toPandas()
    assert out.columns.tolist() == ["doc_id", "start", "n_tokens", "ids_crc32"]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    for row, (doc_id, text) in zip(out.itertuples(), sorted((7 * i % 1009, t) for i, t in enumerate(texts)), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, jobs.END_ID], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), crc32(ids.tobytes()))
        start += len(ids)


def test_no_documents_and_null_keys(spark, tmp_path):
    kind = "doc_id bigint, text string"
    spark.createDataFrame([], kind).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert jobs.write_token_files(spark, f"{tmp_path}/none").count() == 0
    spark.createDataFrame([(1, "a"), (None, "b c"), (1, "a")], kind).write.parquet(f"{tmp_path}/null/documents.parquet")
    rows = jobs.write_token_files(spark, f"{tmp_path}/null").orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in rows] == [(None, 0, 3), (1, 3, 2), (1, 5, 2)]
