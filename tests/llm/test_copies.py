"""Near copies, repeated strings and shared passages against brute force on made-up texts."""

import random
import re
from itertools import combinations

import pytest

from plotwise.llm import components, jaccard_join, passages, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    bases = [[word() for _ in range(150)] for _ in range(6)]
    out = [(1, None), (2, ""), (3, "A b"), (4, "a  B"), (5, "one"), (6, "ab" * 200), (7, " \n"), (8, "w " * 99)]
    for i in range(10, 90):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 1, 2, 4, 9])):
            words[draw.randrange(len(words))] = word()
        out.append((i, " ".join(words)))
    return out


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_match_all_pairs(spark, rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, n string").repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_groups_of_no_rows(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("rows_per_part", [components.ROWS_PER_PART, 7])
def test_components_of_a_long_chain(spark, monkeypatch, rows_per_part):
    monkeypatch.setattr(components, "ROWS_PER_PART", rows_per_part)
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(5, 5), (None, 3), (100, 99)], "a long, b long").repartition(9)
    got = {r["id"]: r["component"] for r in components.components(links).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {100: 99}


def test_bytes_left_match_brute_force(spark, rows):
    seen, want = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                covered[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        runs = len(re.findall(b"\1+", covered))
        want[i] = (len(data), sum(covered), runs, bytes(b for b, c in zip(data, covered, strict=True) if not c))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.without_repeats(docs).collect()}
    assert got == want


def test_repeated_ids_are_one_text(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, None)], "doc_id long, text string")
    assert sorted(bytes(r["kept"]) for r in repeats.without_repeats(docs).collect()) == [b"", b"b", b"c"]


def test_shared_passage_is_found_in_place(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("klmnopqr", k=6))
    passage = [word() for _ in range(80)]
    changed = [*passage[:40], "other", *passage[41:]]
    rows = [(1, " ".join([word() for _ in range(30)] + passage)), (2, " ".join(changed + [word() for _ in range(90)]))]
    rows += [(3, " ".join(word() for _ in range(300))), (4, None), (5, "short")]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["other_id"]) for r in found} == {(2, 1)}
    assert all(r["similarity"] >= 0.8 and r["other_first_word"] == r["first_word"] + 30 for r in found)
    assert any(r["n_words"] >= 75 for r in found)


def test_passage_that_an_earlier_text_quotes_in_part(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("klmnopqr", k=6))
    filler = lambda: [word() for _ in range(60)]
    rows, want = [], set()
    for i in range(0, 120, 3):
        passage = [word() for _ in range(50)]
        rows += [(i, " ".join(filler() + passage[:40] + filler()))]
        rows += [(i + k, " ".join(filler() + passage + filler())) for k in (1, 2)]
        want.add((i + 2, i + 1))
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {(r["doc_id"], r["other_id"]) for r in found} == want
    assert all(r["first_word"] <= 65 and r["first_word"] + r["n_words"] >= 105 for r in found)


def test_texts_that_meet_one_passage_are_compared_in_slices(monkeypatch):
    text = " ".join(f"w{i}" for i in range(60))
    link = {"place": 5, "low": 0, "high": 56, "place_y": 5, "low_y": 0, "high_y": 56}
    names = ["doc", "doc_y", "links", "first", "text_x", "text_y"]
    batch = passages.pa.RecordBatch.from_pylist([dict(zip(names, (i, 1, [link], 0, text, text), strict=True)) for i in range(2, 9002)])
    together, shingles_of = [], passages._shingles
    monkeypatch.setattr(passages, "_shingles", lambda texts: together.append(texts.nbytes) or shingles_of(texts))
    found = next(passages._verify(iter([batch]))).to_pydict()
    assert found["doc_id"] == list(range(2, 9002)) and set(found["n_words"]) == {60}
    assert max(together) < 1.1 * (1 << 20)
