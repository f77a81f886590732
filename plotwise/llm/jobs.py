"""Text jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotwise.llm import (
    bpe,
    decontaminate,
    jaccard_join,
    passages,
    quality_model,
    quality_rules,
    repeats,
    secret_scan,
    token_counts,
    token_files,
    warc,
    whitening,
)
from plotwise.session import output_path

TOKEN_LIMIT = 1024
END_ID = 2  # closes each document in token files


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def reject_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether the quality rules keep it."""
    return quality_rules.quality_rules(_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a classifier trained on labelled ones."""
    docs = _table(spark, folder, "documents")
    model = quality_model.train(docs, _table(spark, folder, "labels"))
    score = docs.select(
        "doc_id",
        F.coalesce(quality_model.held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        quality_model.quality_score(F.col("text"), model).alias("score"),
    )
    return score.withColumn("predicted", (F.col("score") >= quality_model.THRESHOLD).cast("int"))


def index_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and lists the records read back from the archives."""
    return warc.archive_pages(_table(spark, folder, "pages"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long strings that stand earlier."""
    kept = repeats.without_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_leaked_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that stands in a document, with its overlaps."""
    found = decontaminate.with_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    digests = bpe.token_digests(F.col("text"), tokenizer_file("word_bpe_49k.json", tokenizers))
    return _table(spark, folder, "documents").select("doc_id", digests.alias("tokens")).select("doc_id", "tokens.*")


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"))


def find_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that nearly repeat a passage of another document."""
    return passages.shared_passages(_table(spark, folder, "documents"))


def count_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context."""
    tokens = token_counts.token_counts(F.col("text"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    counted = _table(spark, folder, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"), tokens.alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms and all spans."""
    found = secret_scan.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"),
    )


def write_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the corpus as compressed token ids and lists the documents read back from the files."""
    path = output_path(spark, "token-ids")
    token_files.write_ids(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizers), END_ID)
    return token_files.read_ids(spark, path).withColumnsRenamed({"key": "doc_id", "n_ids": "n_tokens"})


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of every embedding, one row each, with the fit's figures."""
    vectors = _table(spark, folder, "embeddings")
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    share = F.lit(model.values / model.total if model.total else model.values)
    rows = whitening.whitened(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(share, F.col("at")).alias("explained"), F.lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )


WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
