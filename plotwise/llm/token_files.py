"""Token ids of a corpus in compressed binary files, and those files read back.

Texts are put in order of their key, encoded, and written by Spark, so the files can lie
in any store it reaches.  A file is one shard: a header, the key and the id count of each
document, and blocks of ids that are compressed and checksummed one by one
(``id_coder``).  All numbers are little-endian:

* ``TIDS``, then as 32-bit numbers: format, part, number within the part, documents,
  blocks, bytes of an id, checksum of the two lists that follow
* keys, then id counts, as 64-bit numbers; a null key is the smallest number
* per block a checksum of all that follows in it, the numbers of ids, distinct ids and
  digits, the distinct ids by first use, and the digits of the coder

Parts and their shards follow each other in order of the key.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotwise.llm import bpe, id_coder
from plotwise.session import materialize

MAGIC, FORMAT = b"TIDS", 1
SHARD_IDS = 1 << 23  # a shard closes with the document that reaches this many ids
KNOWN_WORDS = 200_000  # a full word list is emptied, which costs time but changes nothing
NO_KEY = np.iinfo(np.int64).min


class Encoder:
    """Texts to one flat array of ids, each text closed by an end id."""

    def __init__(self, file: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(file)
        self.library.no_truncation()
        self.library.no_padding()
        self.split = bpe.encoder(file).split
        self.end_id = end_id
        self.forget()

    def forget(self) -> None:
        self.number, self.flat, self.start = {None: 0}, np.array([self.end_id], np.uint32), np.array([0, 1])

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.number]
        ids = [e.ids for e in self.library.encode_batch(new, add_special_tokens=False)]
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
        self.start = np.append(self.start, self.start[-1] + np.cumsum([len(i) for i in ids], dtype=np.int64))
        self.flat = np.append(self.flat, np.array([i for x in ids for i in x], np.uint32))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has."""
        split = [self.split(t or "") for t in texts]
        if len(self.number) > KNOWN_WORDS:
            self.forget()
        self.learn(set().union(*split))
        words = [w for s in split for w in (*s, None)]
        number = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        sizes = self.start[number + 1] - self.start[number]
        ends = np.cumsum(sizes)
        ids = self.flat[np.repeat(self.start[number] - (ends - sizes), sizes) + np.arange(ends[-1])]
        texts_end = ends[np.cumsum([len(s) + 1 for s in split]) - 1]
        return ids, np.diff(texts_end, prepend=0)


@lru_cache(maxsize=1)
def encoder(file: str, end_id: int) -> Encoder:
    """One encoder per Python worker."""
    return Encoder(file, end_id)


def _numbers(*values: int) -> bytes:
    return np.array(values, "<u4").tobytes()


def pack(part: int, number: int, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One shard as bytes."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    blocks = [ids[i : i + id_coder.BLOCK] for i in range(0, len(ids), id_coder.BLOCK)]
    lists = keys.astype("<i8").tobytes() + sizes.astype("<i8").tobytes()
    out = [MAGIC, _numbers(FORMAT, part, number, len(keys), len(blocks), width, crc32(lists)), lists]
    for at in range(0, len(blocks), id_coder.LANES):
        some = blocks[at : at + id_coder.LANES]
        distinct, places = zip(*map(_by_first_use, some), strict=True)
        for block, own, digits in zip(some, distinct, id_coder.encode(list(places)), strict=True):
            body = _numbers(len(block), len(own), len(digits)) + own.astype(f"<u{width}").tobytes() + digits.tobytes()
            out += [_numbers(crc32(body)), body]
    return b"".join(out)


def _by_first_use(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids by first use, and each id's place in that list."""
    own, first, inverse = np.unique(block, return_index=True, return_inverse=True)
    order = np.argsort(first)
    place = np.empty(len(own), np.int64)
    place[order] = np.arange(len(own))
    return own[order], place[inverse]


def unpack(data: bytes) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    """Part, number, keys, id counts and ids of a shard; raises if a checksum differs."""
    head = np.frombuffer(data, "<u4", 8)
    if data[:4] != MAGIC or head[1] != FORMAT:
        raise ValueError("not a token file of this format")
    part, number, n, n_blocks, width, check = map(int, head[2:])
    at = 32 + 16 * n
    if crc32(data[32:at]) != check:
        raise ValueError("the list of documents is damaged")
    keys, sizes = np.frombuffer(data, "<i8", 2 * n, 32).reshape(2, n)
    blocks = []
    for _ in range(n_blocks):
        check, size, own, digits = map(int, np.frombuffer(data, "<u4", 4, at))
        middle, end = at + 16 + own * width, at + 16 + own * width + 4 * digits
        if crc32(data[at + 4 : end]) != check:
            raise ValueError("a block of ids is damaged")
        blocks.append((size, np.frombuffer(data, f"<u{width}", own, at + 16), np.frombuffer(data, "<u4", digits, middle)))
        at = end
    ids = []
    for first in range(0, n_blocks, id_coder.LANES):
        sizes_here, listed, digits = zip(*blocks[first : first + id_coder.LANES], strict=True)
        places = id_coder.decode(list(digits), np.array(sizes_here))
        ids += [own[place].astype("<u4") for own, place in zip(listed, places, strict=True)]
    return part, number, keys, sizes, np.concatenate(ids) if ids else np.zeros(0, "<u4")


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode the texts of ``docs`` and write them to a new folder in order of the key.

    A null or empty text is the end id alone.  A null key comes first; rows that share a
    key lie in order of their texts.
    """
    file = Path(tokenizer).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = encoder(file, end_id), TaskContext.get().partitionId()
        waiting, held, number = [], 0, 0

        def shard() -> pa.RecordBatch:
            keys, sizes, ids = map(np.concatenate, zip(*waiting, strict=True))
            return pa.record_batch({"shard": pa.array([pack(part, number, keys, sizes, ids)], pa.binary())})

        for batch in batches:
            keys = batch.column(0).fill_null(NO_KEY).to_numpy()
            for at in range(0, len(batch), 256):
                ids, sizes = coder.encode(batch.column(1)[at : at + 256].to_pylist())
                waiting.append((keys[at : at + 256], sizes, ids))
                held += len(ids)
                if held >= SHARD_IDS:
                    yield shard()
                    waiting, held, number = [], 0, number + 1
        if waiting:
            yield shard()

    ordered = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
    # The text writer takes a string's bytes as they are and adds a newline, which no reader needs.
    shards = ordered.mapInArrow(run, "shard binary").select(F.col("shard").cast("string"))
    shards.write.option("maxRecordsPerFile", 1).text(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files at ``path``.

    Returns ``key``, ``start`` (ids of all documents before it), ``n_ids`` and ``ids_crc32``
    (checksum of the ids as little-endian 32-bit numbers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                if not content.as_py():
                    continue
                part, number, keys, sizes, ids = unpack(content.as_py())
                ends, data = np.cumsum(sizes), memoryview(ids.tobytes())
                checks = [crc32(data[4 * (e - s) : 4 * e]) for e, s in zip(ends.tolist(), sizes.tolist(), strict=True)]
                yield pa.record_batch({
                    "part": np.full(len(keys), part, np.int32), "number": np.full(len(keys), number, np.int32),
                    "key": pa.array(keys, mask=keys == NO_KEY), "before": ends - sizes, "n_ids": sizes, "ids_crc32": np.array(checks, np.int64),
                })

    files = spark.read.format("binaryFile").load(path).select("content")
    kind = "part int, number int, key bigint, before bigint, n_ids bigint, ids_crc32 bigint"
    rows = materialize(files.mapInArrow(run, kind))
    shards = rows.groupBy("part", "number").agg(F.sum("n_ids").alias("n"))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = shards.groupBy("part").agg(F.sum("n").alias("n")).select("part", earlier(Window.orderBy("part")).alias("parts_before"))
    shards = shards.select("part", "number", earlier(Window.partitionBy("part").orderBy("number")).alias("shards_before"))
    placed = rows.join(shards.join(parts, "part"), ["part", "number"])
    return placed.select("key", (F.col("parts_before") + F.col("shards_before") + F.col("before")).alias("start"), "n_ids", "ids_crc32")
