"""Cheapest repair of chat conversations to an alternating structure.

A sound conversation is empty, or an optional system message and then pairs of a user and
an assistant message.  Each message can be kept (K, free), deleted (D, 3) or given the role
user or assistant (R, 2), and empty messages of either role can be inserted (I, 2).  A
blank message, and one whose role and text came earlier in the conversation, must go; one
that ends without a closing mark costs 1 if it stays.  Of the cheapest repairs, the one
whose letters come first in the alphabet is taken.

Messages are sorted by conversation and turn over many tasks, so a very long conversation
spans several.  Within a task all conversations are repaired together: costs to the end
are products of small cost matrices, doubled in reach each round, and so are the ranks of
the letters ahead and the pointers along them.  Where a conversation goes on in the next
task, only its matrix, exits and last message are exchanged, a few numbers for each task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotwise.session import materialize

NOT_BLANK = r"[^\x20\x09-\x0D]"
CLOSED = r"[.!?][\x20\x09-\x0D]*\z"
NO_CONVERSATION = np.iinfo(np.int64).min

# What the messages so far end with: nothing, a system, a user or an assistant message.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER_NEW = np.array([USER, USER, ASSISTANT, USER])  # the one role that may be added
NEVER = 1 << 28
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = np.array(["D", "I", "K", "R", ""])
STOP = 4

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least cost of going through ``a`` and then ``b``."""
    return np.minimum((a[..., :, :, None] + b[..., None, :, :]).min(-2), NEVER)


def _insertions() -> np.ndarray:
    once = np.full((4, 4), NEVER, np.int32)
    np.fill_diagonal(once, 0)
    once[range(4), AFTER_NEW] = np.minimum(once[range(4), AFTER_NEW], 2)
    return _then(once, once)


INSERTIONS = _insertions()
#: State after keeping a message, by the state before and its role; -1 where it does not fit.
AFTER_KEPT = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
ROLES = "sua"  # initials; all other roles share the last column above
AT_END = np.array([0, 4, 2, 0], np.int32)  # cost of what is missing at the end


def _message_costs() -> np.ndarray:
    """Cost matrix of one message by role and fault, insertions before it included."""
    table = np.full((4, 4, 4, 4), NEVER, np.int32)
    for role in range(4):
        for fault in range(4):
            m = table[role, fault]
            np.fill_diagonal(m, 3)
            if fault in (SOUND, TRUNCATED):
                for state in range(4):
                    left = int(fault == TRUNCATED)
                    m[state, AFTER_NEW[state]] = min(m[state, AFTER_NEW[state]], 2 + left)
                    if (kept := AFTER_KEPT[state, role]) >= 0:
                        m[state, kept] = min(m[state, kept], left)
            table[role, fault] = _then(INSERTIONS, m)
    return table


MESSAGE_COSTS = _message_costs()


@dataclass
class Border:
    """How the part of a conversation that lies in one task joins its other parts."""

    to_end: np.ndarray = field(default_factory=lambda: AT_END)  # cost after the part, by state
    ends: bool = True
    entry: int = NOTHING
    role: int = -1  # of the message before, -1 if there is none
    turn: int | None = None


@dataclass
class Parts:
    """Messages of one task: role, fault, and where each conversation starts."""

    role: np.ndarray
    fault: np.ndarray
    starts: np.ndarray

    def __post_init__(self) -> None:
        self.size = np.diff(np.append(self.starts, len(self.role)))
        self.of = np.repeat(np.arange(len(self.starts)), self.size)

    def costs(self) -> np.ndarray:
        """Cost matrix from before each message to the end of its part."""
        m = MESSAGE_COSTS[self.role, self.fault]
        left = np.repeat(self.starts + self.size, self.size) - np.arange(len(self.role))
        reach = 1
        while reach < self.size.max():
            has = np.flatnonzero(left > reach)
            m[has] = _then(m[has], m[has + reach])
            reach *= 2
        return m

    def follow(self, costs: np.ndarray, borders: list[Border]) -> tuple[np.ndarray, ...]:
        """Least cheapest edits from each part's entry.

        Returns per message the roles inserted before it and its letter and new state; per
        part the roles inserted at the end and the state it ends in.
        """
        n, parts = len(self.role), len(self.starts)
        # One layer of four nodes before each message and one after each part.
        layer, last = np.arange(n) + self.of, self.starts + self.size + np.arange(parts)
        to_end = np.empty((n + parts, 4), np.int32)
        after = np.array([b.to_end for b in borders], np.int32)
        to_end[layer] = np.minimum((costs + after[self.of, None, :]).min(-1), NEVER)
        to_end[last] = after

        here = np.arange(4)
        role, left = self.role[:, None], (self.fault == TRUNCATED)[:, None]
        stays = ((self.fault == SOUND) | (self.fault == TRUNCATED))[:, None]
        kept = AFTER_KEPT[here, role]
        goal = np.tile(np.arange(4 * (n + parts)).reshape(-1, 1, 4).transpose(0, 2, 1), (1, 1, 4))
        price = np.full(goal.shape, NEVER)
        new = lambda at, state: 4 * at[:, None] + state
        goal[layer, :, DELETE], price[layer, :, DELETE] = new(layer + 1, here), 3
        goal[:, :, INSERT], price[layer, :, INSERT] = new(np.arange(n + parts), AFTER_NEW), 2
        price[last[np.array([b.ends for b in borders])], :, INSERT] = 2
        goal[layer, :, KEEP], price[layer, :, KEEP] = new(layer + 1, np.maximum(kept, 0)), np.where(stays & (kept >= 0), left, NEVER)
        goal[layer, :, REROLE], price[layer, :, REROLE] = new(layer + 1, AFTER_NEW), np.where(stays, 2 + left, NEVER)

        goal, price, to_end = goal.reshape(-1, 4), price.reshape(-1, 4), to_end.ravel()
        cheapest = (price + to_end[goal] == to_end[:, None]) & (to_end[:, None] < NEVER)
        letter, target, jumps = _least(cheapest, goal)

        entry = np.array([b.entry for b in borders])
        on = np.zeros(len(letter), bool)
        on[4 * (self.starts + np.arange(parts)) + entry] = True
        for jump in jumps:
            on[jump[on]] = True
        # The first node of each layer: where the part begins, or where a message leads.
        first = np.full(n + parts, -1)
        first[self.starts + np.arange(parts)] = entry
        leads = np.flatnonzero(on & (letter != INSERT) & (letter != STOP))
        first[target[leads] // 4] = target[leads] % 4
        node, inserted = 4 * np.arange(n + parts) + first, np.full(n + parts, "", "<U4")
        while (more := letter[node] == INSERT).any():
            node = np.where(more, target[node], node)
            inserted = np.char.add(inserted, np.where(more, np.where(node % 4 == USER, "u", "a"), ""))
        at = node[layer]
        return inserted[layer], letter[at], target[at] % 4, inserted[last], node[last] % 4


def _least(cheapest: np.ndarray, goal: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The arc of each node on its alphabetically least way to the end.

    Nodes are ranked by the next letter of their way, then by the next two, four and so on:
    the rank for twice the length is that of the node's own rank and of the rank at the end
    of its pointer, and pointers double with it.  Returns letters, targets and pointers.
    """
    nodes = np.arange(len(goal))
    ends = ~cheapest.any(1)
    letter = np.where(ends, STOP, cheapest.argmax(1))
    target = np.where(ends, nodes, goal[nodes, np.minimum(letter, 3)])
    rank, jump, jumps = np.where(ends, 0, letter + 1), target, [target]
    while (jump[jump] != jump).any():
        _, rank = np.unique(rank * (len(nodes) + 5) + rank[jump], return_inverse=True)
        jump = jump[jump]
        jumps.append(jump)
    order = np.where(cheapest, np.arange(4) * (len(nodes) + 5) + rank[goal], np.iinfo(np.int64).max)
    letter = np.where(ends, STOP, order.argmin(1))
    return letter, np.where(ends, nodes, goal[nodes, np.minimum(letter, 3)]), jumps


def in_order(conversations: DataFrame) -> DataFrame:
    """Distinct messages with their copies and faults, sorted and numbered by task.

    Messages of one turn stand in order of role and text.
    """
    text, role = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("text", "role"))
    rows = conversations.select("conv_id", "turn", role, text).groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    said = F.md5(F.concat_ws("\n", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), "role", "text"))
    rows = rows.withColumn("said", said)
    turn = F.struct("turn")  # compares a null turn as the first
    again = rows.groupBy("said").agg(F.min(turn).alias("first"), F.max(turn).alias("last")).where("first < last").select("said", "first")
    fault = (
        F.when(~F.col("text").rlike(NOT_BLANK), BLANK)
        .when(F.col("first").isNotNull() & (turn > F.col("first")), DUPLICATE)
        .when(~F.col("text").rlike(CLOSED), TRUNCATED)
        .otherwise(SOUND)
    )
    rows = rows.join(again, "said", "left").withColumn("fault", fault).drop("said", "first")
    spread = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    return materialize(spread.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("part", F.spark_partition_id()))


def _read(batches: Iterator[pa.RecordBatch]) -> tuple[list[pa.RecordBatch], np.ndarray, Parts | None]:
    held = [b for b in batches if len(b)]
    if not held:
        return held, np.zeros(0, np.int64), None
    table = pa.Table.from_batches(held)
    conv = table["conv_id"].fill_null(NO_CONVERSATION).to_numpy()
    starts = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
    role = np.array([ROLES.find(r) if r else 3 for r in table["initial"].to_pylist()])
    return held, conv, Parts(np.where(role < 0, 3, role), table["fault"].to_numpy(), starts)


def _borders(rows: DataFrame) -> dict[int, dict[int, Border]]:
    """Borders of the conversations that lie in more than one task, by task and id."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, conv, parts = _read(batches)
        if parts:
            at = np.unique([0, len(parts.starts) - 1])
            last = parts.starts[at] + parts.size[at] - 1
            turns = pa.concat_arrays([b["turn"] for b in held]).take(pa.array(last))
            costs = parts.costs()[parts.starts[at]].reshape(-1, 16).tolist()
            part = held[0]["part"][0].as_py()
            yield pa.record_batch({
                "part": np.full(len(at), part, np.int32), "conv": conv[last], "costs": pa.array(costs, pa.list_(pa.int32())),
                "role": parts.role[last].astype(np.int32), "turn": turns,
            })

    narrow = rows.select("part", "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    found = narrow.mapInArrow(ends, "part int, conv bigint, costs array<int>, role int, turn bigint").collect()
    chains = defaultdict(list)
    for row in sorted(found, key=lambda r: r["part"]):
        chains[row["conv"]].append(row)
    chains = {conv: chain for conv, chain in chains.items() if len(chain) > 1}
    borders: dict[int, dict[int, Border]] = defaultdict(dict)
    for conv, chain in chains.items():
        to_end = AT_END
        for i in range(len(chain) - 1, -1, -1):
            before = chain[i - 1] if i else None
            role, turn = (before["role"], before["turn"]) if before else (-1, None)
            borders[chain[i]["part"]][conv] = Border(to_end, i == len(chain) - 1, NOTHING, role, turn)
            to_end = np.minimum((np.array(chain[i]["costs"]).reshape(4, 4) + to_end).min(1), NEVER)
    if not chains:
        return {}

    def exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, conv, parts = _read(batches)
        own = borders.get(held[0]["part"][0].as_py(), {}) if held else {}
        for i in [i for i in ({0, len(parts.starts) - 1} if parts else ()) if conv[parts.starts[i]] in own]:
            here = slice(parts.starts[i], parts.starts[i] + parts.size[i])
            one = Parts(parts.role[here], parts.fault[here], np.array([0]))
            costs, border = one.costs(), own[conv[parts.starts[i]]]
            # An entry that cannot lead to the end has no exit, and is never used.
            out = [int(one.follow(costs, [replace(border, entry=s)])[4][0]) for s in range(4)]
            yield pa.record_batch({"part": held[0]["part"][:1], "conv": conv[here][:1], "exits": pa.array([out], pa.list_(pa.int32()))})

    found = {(r["part"], r["conv"]): r["exits"] for r in narrow.mapInArrow(exits, "part int, conv bigint, exits array<int>").collect()}
    for conv, chain in chains.items():
        state = NOTHING
        for row in chain:
            borders[row["part"]][conv].entry = state
            state = found[row["part"], conv][state]
    return dict(borders)


def repair(conversations: DataFrame) -> DataFrame:
    """The edit of every message, from columns conv_id, turn, role and text.

    Messages go by turn, null turns first.  A null role or text is a space.  Equal messages
    of one turn are one row with their number of ``copies``; all but the first are deleted.

    Returns conv_id, turn, role, text, copies and ``fault`` (0 none, 1 blank, 2 duplicate,
    3 truncated), and: ``inserted`` and ``appended``, initials of the roles inserted before
    and after it; ``edit``, its letter; ``new_role``; ``audit``, on the first row of each
    conversation in a task, the letters of all its rows there; ``illegal``, whether its
    role may not follow the one before; ``new_turn``; and ``part`` and ``at``, its place.
    """
    rows = in_order(conversations)
    borders = _borders(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, conv, parts = _read(batches)
        if not parts:
            return
        table = pa.Table.from_batches(held)
        own = borders.get(table["part"][0].as_py(), {})
        edges = [own.get(c, Border()) for c in conv[parts.starts].tolist()]
        inserted, letter, state, tail, _ = parts.follow(parts.costs(), edges)
        appended = np.full(len(conv), "", "<U4")
        appended[parts.starts + parts.size - 1] = tail

        before = np.append(-1, parts.role[:-1])
        before[parts.starts] = [e.role for e in edges]
        fits = np.isin(before * 4 + parts.role, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])
        turns = table["turn"].to_pylist()
        first = dict(zip(parts.starts.tolist(), edges, strict=True))
        new = [(e.role < 0 or e.turn != t) if (e := first.get(i)) else turns[i - 1] != t for i, t in enumerate(turns)]

        edits = np.char.add(np.char.replace(np.char.replace(inserted, "u", "I"), "a", "I"), LETTERS[letter])
        copies, ends = table["copies"].to_pylist(), np.char.str_len(appended).tolist()
        pieces = [e + "D" * (c - 1) + "I" * a for e, c, a in zip(edits.tolist(), copies, ends, strict=True)]
        audit = [""] * len(pieces)
        for a, size in zip(parts.starts.tolist(), parts.size.tolist(), strict=True):
            audit[a] = "".join(pieces[a : a + size])
        new_role = np.where(letter == DELETE, None, np.where(state == USER, "user", "assistant"))
        kept = letter == KEEP
        roles = [r if k else n for r, k, n in zip(table["role"].to_pylist(), kept.tolist(), new_role.tolist(), strict=True)]
        out = table.drop_columns(["initial"])
        for name, values in {
            "inserted": inserted, "edit": LETTERS[letter], "new_role": pa.array(roles, pa.string()), "appended": appended,
            "audit": pa.array(audit, pa.string()), "illegal": (before >= 0) & ~fits, "new_turn": new, "at": np.arange(len(conv)),
        }.items():
            out = out.append_column(name, pa.array(values) if not isinstance(values, pa.Array) else values)
        yield from out.to_batches(max_chunksize=10_000)

    columns = rows.select("conv_id", "turn", "role", "text", "copies", "fault", "part", F.substring("role", 1, 1).alias("initial"))
    kind = "conv_id bigint, turn bigint, role string, text string, copies bigint, fault int, part int, inserted string, edit string, new_role string, appended string, audit string, illegal boolean, new_turn boolean, at bigint"
    return columns.mapInArrow(run, kind)


def lines(inserted: Column, new_role: Column, text: Column, appended: Column) -> Column:
    """Messages that stand where one message stood, as an array of ``role:text``."""
    added = lambda c: F.transform(F.filter(F.split(c, ""), lambda r: r != ""), lambda r: F.when(r == "u", "user:").otherwise("assistant:"))
    own = F.when(new_role.isNotNull(), F.array(F.concat(new_role, F.lit(":"), text))).otherwise(F.array().cast("array<string>"))
    return F.concat(added(inserted), own, added(appended))


def figures(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its gaps and faults, and the cost and letters of its repair."""
    count = lambda fault: F.sum(F.when(F.col("fault") == fault, F.col("copies")).otherwise(0))
    others = F.sum(F.when(F.col("fault").isin(SOUND, TRUNCATED), F.col("copies") - 1).otherwise(0))
    edit = F.when(F.col("edit") == "D", 3).otherwise(F.when(F.col("edit") == "R", 2).otherwise(0) + (F.col("fault") == TRUNCATED).cast("int"))
    cost = edit + 2 * (F.length("inserted") + F.length("appended")) + 3 * (F.col("copies") - 1)
    pieces = F.array_sort(F.collect_list(F.when(F.col("audit") != "", F.struct("part", "audit"))))
    turns = F.sum((F.col("new_turn") & F.col("turn").isNotNull()).cast("bigint"))
    return repaired.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - turns, F.lit(0)).alias("gaps"),
        count(BLANK).alias("blank"), (count(DUPLICATE) + others).alias("duplicate"),
        F.sum((F.col("fault") == TRUNCATED).cast("bigint")).alias("truncated"),
        F.sum(F.col("illegal").cast("bigint") + F.col("copies") - 1).alias("illegal"),
        F.sum(cost).alias("cost"), F.array_join(F.transform(pieces, lambda p: p["audit"]), "").alias("audit"),
    )


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its messages joined by newlines.

    Messages stream through one task in order, so a long conversation takes time but no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest, between = None, None, b""
        for batch in batches:
            done = []
            for conv, text in zip(batch["conv_id"].to_pylist(), batch["said"].to_pylist(), strict=True):
                if digest is None or conv != last:
                    if digest:
                        done.append((last, digest.hexdigest()))
                    last, digest, between = conv, sha256(), b""
                digest.update(between + text.encode())
                between = b"\n"
            yield _table(done)
        if digest:
            yield _table([(last, digest.hexdigest())])

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch({"conv_id": pa.array([r[0] for r in rows], pa.int64()), "sha256": pa.array([r[1] for r in rows], pa.string())})

    said = lines(*(F.col(c) for c in ("inserted", "new_role", "text", "appended")))
    rows = repaired.select("conv_id", "part", "at", said.alias("said")).where(F.size("said") > 0)
    rows = rows.select("conv_id", "part", "at", F.array_join("said", "\n").alias("said"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "at").select("conv_id", "said")
    return ordered.mapInArrow(run, "conv_id bigint, sha256 string")
