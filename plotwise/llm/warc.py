"""Web pages as WARC archives, and archives read back record by record.

Archives are written by Spark's text writer, one record per row, so they can lie in any
store Spark reaches.  A page whose payload another page already has is a revisit record
that names that page instead of repeating the payload.

Reading splits archives at every version line, wherever it stands, so a large archive is
read by many tasks.  Each such place is only a candidate: its header says where the next
record starts.  From the start of the file, pointer jumping (each round doubles the
stretch a pointer spans) keeps the candidates that the chain reaches.  A version line
inside a payload is never reached and goes back into the payload.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotwise.session import materialize, output_path

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
LEAST_SHARED = 100  # bytes; smaller payloads are never revisits
RECORDS_PER_FILE = 20_000
STRETCH = 256 << 20  # bytes of an archive whose record starts one task follows
DATE = "2024-01-01T00:00:00Z"


def _header(fields: dict[str, Column]) -> Column:
    return F.concat(*[F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in fields.items()])


def page_records(pages: DataFrame) -> DataFrame:
    """One WARC record per row of ``pages``, as text without the closing empty lines.

    Needs page_id, url and html.  A null html is an empty payload and a null url an empty
    one.  Equal payloads of 100 bytes or more are stored once, with the smallest page_id;
    rows that repeat that page_id are responses too.
    """
    payload = F.coalesce("html", F.lit(""))
    size = F.octet_length(payload)
    base = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"), payload.alias("payload"),
        size.alias("size"), F.sha2(payload.cast("binary"), 256).alias("digest"),
    )
    # Only digests that several pages share are joined back: one row each.
    shared = (
        base.where(F.col("size") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where("original < last")
        .drop("last")
    )
    revisit = F.col("original") < F.col("page_id")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END)
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    common = {
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), page, F.lit(">")),
        "WARC-Date": F.lit(DATE),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    refers = {"WARC-Refers-To": F.concat(F.lit("<urn:page:"), F.col("original").cast("string"), F.lit(">"))}
    length = {"Content-Length": F.octet_length("block").cast("string")}
    return (
        base.join(shared, "digest", "left")
        .withColumn("block", block)
        .select(
            F.concat(
                F.lit(VERSION),
                F.when(revisit, _header({"WARC-Type": F.lit("revisit")} | refers)).otherwise(
                    _header({"WARC-Type": F.lit("response")})
                ),
                _header(common | length),
                F.lit("\r\n"),
                "block",
            ).alias("value")
        )
    )


def write_archives(pages: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write ``pages`` as archives into the new folder ``path``."""
    page_records(pages).write.option("lineSep", END).option("compression", compression).option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(path)


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every stretch from one version line to the next: file, split, place, size, span and content.

    Split and place order the stretches of a file; span is the distance to the next record.
    A place depends on how files are dealt to tasks, which changes with the cores at hand, so
    the stretches are written once with their places and all later steps read that table.
    """
    raw = spark.read.option("lineSep", VERSION).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("content"),
    )
    stretches = output_path(spark, "stretches")
    sizes = {"size": F.octet_length("content"), "span": _successor_size()}
    raw.withColumns(sizes).write.option("compression", "zstd").parquet(stretches)
    return spark.read.parquet(stretches)


def _field(header: Column, name: str) -> Column:
    # Flag d: only a line feed ends a line, not the separators that an address may hold.
    return F.regexp_extract(header, rf"(?imd)^{name}:[ \t]*([^\r\n]*)", 1)


def _pointers(start: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Index of each record's successor; a record without one here points to itself."""
    at = np.minimum(np.searchsorted(start, following), len(start) - 1)
    return np.where((start[at] == following) & (following > start), at, np.arange(len(start)))


def _ends(jump: np.ndarray) -> np.ndarray:
    """Where each chain ends: every round doubles the stretch a pointer spans."""
    while True:
        further = jump[jump]
        if (further == jump).all():
            return jump
        jump = further


def _reached(jump: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """All records that the marked ones lead to, with doubling pointers."""
    while True:
        now = seen.copy()
        now[jump[seen]] = True
        further = jump[jump]
        if (further == jump).all() and (now == seen).all():
            return seen
        seen, jump = now, further


def _leave(links: pd.DataFrame) -> pd.DataFrame:
    links = links.sort_values("start")
    start, following = links["start"].to_numpy(), links["next"].to_numpy()
    return links.assign(next=following[_ends(_pointers(start, following))])[["file", "start", "next"]]


def _follow(links: pd.DataFrame, entries: np.ndarray) -> pd.DataFrame:
    links = links.sort_values("start")
    start = links["start"].to_numpy()
    return links[_reached(_pointers(start, links["next"].to_numpy()), np.isin(start, entries))][["file", "start"]]


def reachable(links: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Candidates that the chain from each file's start reaches.

    ``links`` has file, start and next.  Files are cut into stretches, so no task holds more
    than the candidates of one.  First each stretch finds where its chains leave it, then the
    few places where chains enter stretches are followed through the file, and last each
    stretch keeps what its reached entries lead to.
    """
    part = (F.col("start") / stretch).cast("bigint")
    leaving = materialize(
        links.withColumn("part", part).groupBy("file", "part").applyInPandas(_leave, "file string, start bigint, next bigint")
    )
    targets = leaving.select("file", F.col("next").alias("start")).distinct()
    doors = leaving.join(targets, ["file", "start"], "left_semi").unionByName(leaving.where("start = 0"))
    entries = doors.groupBy("file").applyInPandas(
        lambda d: _follow(d, np.zeros(1, np.int64)), "file string, start bigint"
    )
    return (
        links.withColumn("part", part)
        .groupBy("file", "part")
        .cogroup(entries.withColumn("part", part).groupBy("file", "part"))
        .applyInPandas(lambda d, e: _follow(d, e["start"].to_numpy()), "file string, start bigint")
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``: file, start, header, block (binary).

    A record whose block holds version lines is put together again from its stretches.
    """
    order = Window.partitionBy("file").orderBy("split", "place")
    parts = candidates(spark, path)
    # Starts count the bytes before; the first stretch of a file is what stands before its first version line: nothing.
    step = F.col("size") + len(VERSION)
    placed = materialize(
        parts.drop("content").withColumn("end", F.sum(step).over(order)).select(
            "file", "split", "place", (F.col("end") - step - len(VERSION)).alias("start"), "span"
        )
    )
    links = placed.where("start >= 0 and span is not null").select("file", "start", (F.col("start") + F.col("span")).alias("next"))
    kept = materialize(reachable(links)).withColumn("is_record", F.lit(True))
    # Each stretch belongs to the last record that starts at or before it.
    owner = (
        placed.where("start >= 0")
        .join(kept, ["file", "start"], "left")
        .withColumn("record", F.last(F.when(F.col("is_record"), F.col("start")), True).over(Window.partitionBy("file").orderBy("start")))
        .select("file", "split", "place", "start", "record", F.col("is_record").isNull().alias("inner"))
    )
    split_up = owner.where("inner").select("file", "record").distinct()
    whole = owner.join(split_up.withColumn("broken", F.lit(True)), ["file", "record"], "left")
    rows = parts.select("file", "split", "place", "content").join(whole, ["file", "split", "place"])
    single = rows.where("broken is null").select("file", F.col("record").alias("start"), "content")
    joined = (
        rows.where("broken")
        .groupBy("file", "record")
        .agg(F.array_sort(F.collect_list(F.struct("start", "content"))).alias("parts"))
        .select("file", F.col("record").alias("start"), _glued(F.col("parts")).alias("content"))
    )
    return single.unionByName(joined).select("file", "start", *_record(F.col("content")))


def _glued(parts: Column) -> Column:
    """Stretches with the version lines between them put back."""
    between = F.lit(VERSION).cast("binary")
    return F.aggregate(
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), parts[0]["content"], lambda a, p: F.concat(a, between, p["content"])
    )


def _head(content: Column) -> Column:
    return F.substring_index(content.cast("string"), END, 1)


def _successor_size() -> Column:
    """Bytes from a candidate to the record after it, null where no header says so."""
    head = _head(F.col("content"))
    length = _field(head, "Content-Length").try_cast("bigint")
    return len(VERSION) + F.octet_length(head) + len(END) + length + len(END)


def _record(content: Column) -> list[Column]:
    head = _head(content)
    length = _field(head, "Content-Length").cast("int")
    return [head.alias("header"), F.substr(content, F.octet_length(head) + len(END) + 1, length).alias("block")]


def page_index(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of page records.

    A response's digest is computed from the payload as read; a revisit's comes from its
    header, where the payload's size stands too.
    """
    page = lambda name: F.regexp_extract(_field(F.col("header"), name), r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    kind = _field(F.col("header"), "WARC-Type")
    http = _head(F.col("block"))
    payload = F.substr("block", F.octet_length(http) + len(END) + 1)
    revisit = kind == "revisit"
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(revisit, _field(http, "Content-Length").try_cast("bigint"))
        .otherwise(F.octet_length(payload).cast("bigint"))
        .alias("payload_bytes"),
        F.when(revisit, F.substring_index(_field(F.col("header"), "WARC-Payload-Digest"), ":", -1))
        .otherwise(F.sha2(payload, 256))
        .alias("payload_digest"),
        kind.alias("record_type"),
        F.when(revisit, page("WARC-Refers-To")).alias("refers_to"),
    )


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives, read these back and list their records."""
    spark = pages.sparkSession
    path = output_path(spark, "archives")
    write_archives(pages, path)
    return page_index(read_archives(spark, path))
