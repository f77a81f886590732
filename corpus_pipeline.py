"""From raw documents to training tokens, in five stages.

Each stage works on all that the one before kept and is written as Parquet before the
next starts, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotwise.llm import bpe, decontaminate, jaccard_join, quality_model, secret_scan
from plotwise.llm.jobs import tokenizer_file
from plotwise.session import output_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_model.quality_score(F.col("text"), model) >= quality_model.THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows that repeat an id count as one document.  Rows without an id stay.
    """
    groups = jaccard_join.similar_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontaminate.with_leaks(docs, items, "_leaks").where(F.size("_leaks") == 0).drop("_leaks")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret and the length to match."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, and the text they decode to."""
    tokens = bpe.tokens(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return docs.select("doc_id", "lang", "source", tokens.alias("tokens")).select("doc_id", "lang", "source", "tokens.*")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked),
    ("secret scans", mask_secrets),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last one's rows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = output_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
