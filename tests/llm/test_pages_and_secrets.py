"""Archives, benchmark items and secrets.  All pages, items and credentials are made up for the tests."""

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from plotwise.llm import decontaminate, secret_scan, warc
from plotwise.llm.words import flatten
from plotwise.session import output_path

INNER = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def test_archived_pages_come_back(spark):
    long = "é" * 60
    pages = {1: INNER * 3, 2: None, 4: long, 3: long, 5: "WARC/1.1\r\nWARC/1.1\r\n", 6: "x\r\n\r\nWARC/1.1\r\n", 7: "a", 8: "a", 9: long}
    rows = [(i, None if i == 2 else "http://u", html, "clash") for i, html in pages.items()]
    got = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string, size string")).collect()
    want = set()
    for i, html in pages.items():
        data = (html or "").encode()
        copy = html == long and i != 3
        want.add((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if copy else "response", 3 if copy else None))
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_records_stay_whole_when_files_are_dealt_anew(spark):
    rows = [(i, "http://u", f"page {i} " * (i % 7 + 1)) for i in range(600)]
    path = output_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(12), path)
    setting = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(setting, 12)
        records = warc.page_index(warc.read_archives(spark, path))
        spark.conf.set(setting, 2)
        got = records.select("page_id", "payload_bytes").collect()
    finally:
        spark.conf.unset(setting)
    assert sorted(map(tuple, got)) == [(i, len(html)) for i, _, html in rows]


def test_chains_across_stretches(spark):
    links = [(0, 10), (3, 7), (7, 10), (10, 25), (12, 25), (25, 31), (31, 60), (40, 50), (50, 60), (60, 99)]
    table = spark.createDataFrame([("f", a, b) for a, b in links], "file string, start long, next long")
    for stretch in (1 << 20, 8):
        assert sorted(r["start"] for r in warc.reachable(table, stretch).collect()) == [0, 10, 25, 31, 60]


def test_items_are_found_whole_only(spark):
    question, answer = "Which river runs past the seven old mills of Tarnholt", "It is the cold green Ebrach near Lund."
    items = spark.createDataFrame([(1, f"{question}? {answer}"), (2, "Name the oldest lighthouse keeper of Varn. Nobody knows the name today."), (3, None)], "item_id long, text string")
    filler = "some ordinary words about nothing " * 40
    docs = spark.createDataFrame(
        [(1, f"{filler}{question.upper()}? {answer} {filler}"), (2, f"{filler}{question}? {filler}"), (3, filler), (4, None), (5, "")],
        "doc_id long, text string",
    )
    found = decontaminate.with_leaks(docs, items).select("doc_id", F.col("leaks.item_id").alias("i")).collect()
    assert {r["doc_id"]: r["i"] for r in found} == {1: [1], 2: [], 3: [], 4: [], 5: []}


def test_every_copy_that_passes_the_overlap_rule_is_found():
    """Items that share a template, and copies of them with words missing or exchanged."""
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=6))
    template = [word() for _ in range(50)]
    texts = []
    for i in range(100):
        own = [template[j] if j % 9 else word() for j in range(50)]
        texts.append(" ".join(own[:36]) + "? " + " ".join(own[36:]))
    index = decontaminate.Index.build(list(range(100)), texts)
    grams = lambda words: [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    copies, want = [], set()
    for i in range(300):
        words = texts[i % 100].replace("?", "").split()
        for at in draw.sample(range(50), draw.randint(0, 2)):
            words[at] = word()
        copies.append(" ".join(words))
        here = set(grams(words))
        for item, text in enumerate(texts):
            parts = grams(text.replace("?", "").split())
            question, answer = parts[:32], parts[32:]
            if all(sum(g in here for g in part) >= 0.8 * len(part) for part in (question, answer)):
                want.add((i, item))
    found = {(text, item) for text, item, *_ in index.search(flatten(pa.array(copies)))}
    assert found == want and len(want) > 100


KNOWN = [
    (0, re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 6),
    (1, re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    (2, re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]


def test_secrets_match_plain_patterns_and_are_masked(spark):
    random_key = "q8Zr2LxV0pTn7KdWs3YbGh5Mf"
    texts = [
        None, "", "é password = 'hunter22' and Token:abc", "secret=token:abcdefg", "AKIA" + "Q7" * 8 + " AKIA12",
        "deadbeef" * 3 + " x " + "0f" * 11, f"key {random_key}. end", "an-ordinary-hyphenated-compound-word", "A" * 5000,
    ]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, secrets string")
    for row in secret_scan.scan(docs).collect():
        want = sorted((m.start(), k, m.end()) for k, p, ok in KNOWN for m in p.finditer(row["text"] or "") if ok(m))
        assert [tuple(s) for s in row["secrets"] if s["kind"] < 3] == want
        assert any(s["kind"] == 3 for s in row["secrets"]) == (random_key in (row["text"] or ""))
    masked = [r["text"] for r in secret_scan.redact(docs.select("text")).collect()]
    assert masked[:3] == [None, "", "é [secret]' and Token:abc"]
    assert masked[6] == "key [secret]. end" and masked[7] == texts[7]


def test_a_made_up_part_hides_only_itself(spark):
    key = "q8Zr2LxV0pTn7KdWs3YbGh5Mf"
    shown = [f"docs/example/{key}", f"{key}/placeholder", f"your-{key}", f"your_example={key}", f"a/xxxxxx_{key}-example", key]
    hidden = [f"EXAMPLE{key}", f"docs/{key}example/page", "your-api-key-goes-in-here", "example/placeholder/your_own_words", "x" * 5000]
    docs = spark.createDataFrame([(t,) for t in shown + hidden], "text string")
    found = {r["text"] for r in secret_scan.scan(docs).collect() if r["secrets"]}
    assert found == set(shown)


def test_rulers_and_very_many_matches(spark):
    """Long rows of marks stay harmless; places are right beyond one block of matches."""
    many = "".join(f"é{i % 16:x}{i:031x} " for i in range(1, 3000))
    texts = ["=" * 100_000, "-_" * 50_000, "A=" * 50_000, many]
    found = {r["text"]: r["secrets"] for r in secret_scan.scan(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert [len(found[t]) for t in texts[:3]] == [0, 0, 0]
    want = [(m.start(), m.end()) for m in KNOWN[2][1].finditer(many) if KNOWN[2][2](m)]
    assert len(want) == 2999 and [(s["start"], s["end"]) for s in found[many] if s["kind"] == 2] == want


def test_line_separators_in_addresses(spark):
    rows = [(i, f"http://u/{mark}Content-Length: 3{mark}WARC-Type: revisit", "page") for i, mark in enumerate(map(chr, (0x85, 0x2028, 0x2029, 0x0B, 0x0A, 0x0D)))]
    got = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["payload_bytes"], r["record_type"]) for r in got) == [(i, 4, "response") for i in range(6)]
