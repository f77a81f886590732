"""Repairs against a search over all edits, on chat turns made up for the test."""

import heapq
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from plotwise.llm import conversation_repair as repair

SOUND = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """Cost, letters and messages by trying edits in order of cost and letters."""
    seen, faults = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, best = [(0, "", 0, "", ())], {}
    while heap:
        cost, audit, at, initials, out = heapq.heappop(heap)
        state = (at, initials[-1:], bool(initials))
        if at == len(rows) and SOUND.fullmatch(initials):
            return cost, audit, faults, "\n".join(out)
        if best.setdefault(state, cost) < cost:
            continue
        fits = lambda r: re.fullmatch("s?(ua)*u?", initials + r[:1]) and r[:1]
        for role in ("user", "assistant"):
            if fits(role):
                heapq.heappush(heap, (cost + 2, audit + "I", at, initials + role[0], (*out, role + ":")))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, initials, out))
            if faults[at] in ("", "truncated"):
                left = int(faults[at] == "truncated")
                if fits(role):
                    heapq.heappush(heap, (cost + left, audit + "K", at + 1, initials + role[0], (*out, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    if new != role and fits(new):
                        heapq.heappush(heap, (cost + left + 2, audit + "R", at + 1, initials + new[0], (*out, f"{new}:{text}")))


def made_up(n, draw, longest=7):
    roles, texts = ["system", "user", "assistant", "tool", " "], ["Yes.", "No!", "cut", " ", "Why? ", "a\nb", "So.\n"]
    for conv in range(n):
        for turn in range(draw.randint(1, longest)):
            yield conv, turn, draw.choices(roles, [1, 4, 4, 1, 1])[0], draw.choice(texts)


def collected(spark, rows):
    data = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    fixed = repair.repair(data).cache()
    digest = {r["conv_id"]: r["sha256"] for r in repair.digests(fixed).collect()}
    return {r["conv_id"]: (r, digest.get(r["conv_id"], sha256(b"").hexdigest())) for r in repair.figures(fixed).collect()}


@pytest.mark.parametrize("pieces", [1, 40])
def test_repairs_match_a_search(spark, monkeypatch, pieces):
    """Also with conversations that lie in several tasks."""
    if pieces > 1:
        frame = type(spark.range(1))
        by_range = frame.repartitionByRange
        monkeypatch.setattr(frame, "repartitionByRange", lambda self, *c: by_range(self, pieces, *c))
    rows = list(made_up(400, random.Random(pieces)))
    if pieces > 1:
        rows = [(conv // 8, 10 * conv + turn, role, text) for conv, turn, role, text in rows]
    got = collected(spark, rows)
    by_conv = {}
    for conv, turn, role, text in rows:
        by_conv.setdefault(conv, []).append((role, text))
    assert got.keys() == by_conv.keys()
    for conv, messages in by_conv.items():
        cost, audit, faults, text = cheapest(messages)
        row, digest = got[conv]
        assert (row["cost"], row["audit"]) == (cost, audit), messages
        assert digest == sha256(text.encode()).hexdigest(), messages
        assert [row[k] for k in ("blank", "duplicate", "truncated")] == [faults.count(k) for k in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(messages, messages[1:])]
        assert row["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_null_turns_copies_and_gaps(spark):
    rows = [(1, None, "user", "Hi."), (1, 4, "assistant", "Ho."), (1, 4, "assistant", "Ho."), (1, 8, None, None), (2, None, "user", "Hi."), (None, 1, "user", "Hi.")]
    got = collected(spark, rows)
    row = got[1][0]
    assert (row["gaps"], row["blank"], row["duplicate"], row["illegal"], row["cost"], row["audit"]) == (3, 1, 1, 2, 6, "KKDD")
    assert got[1][1] == sha256(b"user:Hi.\nassistant:Ho.").hexdigest()
    assert (got[2][0]["gaps"], got[2][0]["audit"]) == (0, "KI") and got[None][0]["audit"] == "KI"


def test_no_messages(spark):
    assert collected(spark, []) == {}
    assert repair.repair(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).where(F.lit(True)).count() == 0
