"""Compression of token ids by arithmetic coding, many blocks at a time.

A block holds up to ``BLOCK`` ids and starts afresh, so each can be decoded alone.  Its
distinct ids are listed in order of first use; the coder then works on places in that
list.  Three predictions are mixed: what followed the last two ids before, what followed
the last id before, and how often each id occurred so far.  Their weights follow how
often each was right.  A range coder turns the mixed probabilities into 32-bit digits.

Blocks are coded in step: one numpy operation moves all of them on by one id.  All
arithmetic is on whole numbers, so every machine decodes alike.
"""

from __future__ import annotations

import numpy as np

BLOCK = 8192  # ids in a block
LANES = 1024  # blocks coded in step, which bounds memory
WHOLE = 20  # bits of the sum of all probabilities
LEAST = 1 << 15  # share of it that predictions leave to the counts; exceeds 3 * BLOCK
DIGIT = np.uint64(32)
LOW = np.uint64((1 << 32) - 1)


class Mixer:
    """Predictions of the next place in each of ``n`` blocks, and their intervals."""

    def __init__(self, n: int):
        self.counts = np.zeros(n * BLOCK, np.uint16)
        self.distinct = np.zeros(n, np.int64)
        # What followed a place or a pair: 1 + 4 * place + times right in a row, up to 3.
        self.after = [np.zeros(n * BLOCK, np.uint16), np.zeros(n * BLOCK, np.uint16)]
        self.right = [np.full(n * 4, 1 << (WHOLE - 1), np.int64), np.full(n * 4, 1 << (WHOLE - 1), np.int64)]
        self.last = np.zeros((2, n), np.int64)
        self.first, self.four = np.arange(n) * BLOCK, np.arange(n) * 4
        self.seen = self.due = 0

    def recount(self) -> None:
        """Bring the counts that intervals go by up to date; done each time blocks grew by half."""
        self.known, self.tabled = self.seen, self.distinct.copy()
        self.upto = np.concatenate(([0], np.cumsum(self.counts, dtype=np.int32)), dtype=np.int32)
        self.listed = np.repeat(np.tile(np.arange(BLOCK, dtype=np.uint16), len(self.first)), self.counts)
        self.due = self.seen + max(32, self.seen // 2)

    def predict(self, k: int) -> None:
        """Set the guesses of the first ``k`` blocks and their shares of the whole."""
        if self.seen == self.due or k < len(self.first):
            self.shrink(k)
            self.recount()
        one, two = self.last
        self.slots = [self.first + ((two * 5167 + one * 31) & (BLOCK - 1)), self.first + one]
        left = (1 << WHOLE) - LEAST
        self.guess, self.share, self.trust = [], [], []
        for after, right, slot in zip(self.after, self.right, self.slots, strict=True):
            entry = after[slot].astype(np.int64) - 1
            trust = self.four + (entry & 3)
            share = (left * right[trust] >> WHOLE) * (entry >= 0)
            left = left - share
            self.guess.append(entry >> 2)
            self.share.append(share)
            self.trust.append(trust)
        both = self.share[1] * (self.guess[0] == self.guess[1])
        self.share[0] += both
        self.share[1] -= both
        self.guessed = self.share[0] + self.share[1]

    def shrink(self, k: int) -> None:
        """Forget blocks that have ended."""
        if k < len(self.first):
            self.counts, self.distinct, self.last = self.counts[: k * BLOCK], self.distinct[:k], self.last[:, :k]
            self.first, self.four = self.first[:k], self.four[:k]

    def place_at(self, point: np.ndarray) -> np.ndarray:
        """The place whose interval holds each point of the whole."""
        room, recent = (1 << WHOLE) - self.guessed, self.distinct - self.tabled
        total = self.known + recent + self.distinct + 1
        target = ((point - self.guessed + 1) * total - 1) // room
        old = self.upto[self.first] + np.clip(target, 0, max(self.known - 1, 0))
        listed = self.listed[old] if self.known else 0
        place = np.where(target < self.known, listed, np.minimum(target - self.known, recent) + self.tabled)
        return np.where(point < self.share[0], self.guess[0], np.where(point < self.guessed, self.guess[1], place))

    def interval(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each place's share of the whole."""
        (a, b), (wa, wb) = self.guess, self.share
        room, recent = (1 << WHOLE) - self.guessed, self.distinct - self.tabled
        total = self.known + recent + self.distinct + 1
        at = self.first + place
        start, tabled = self.upto[at], place < self.tabled
        low = np.where(tabled, start - self.upto[self.first], self.known + place - self.tabled)
        high = low + np.where(tabled, self.upto[at + 1] - start, np.where(place < self.distinct, 1, self.distinct + 1))
        low, high = room * low // total, room * high // total
        by_a, by_b = (place == a) & (wa > 0), (place == b) & (wb > 0)
        start = np.where(by_a, 0, np.where(by_b, wa, self.guessed + low))
        return start, np.where(by_a, wa, np.where(by_b, wb, high - low))

    def learn(self, place: np.ndarray) -> None:
        """Take in the places that came."""
        self.counts[self.first + place] += 1
        self.distinct += place == self.distinct
        for after, right, slot, guess, trust in zip(self.after, self.right, self.slots, self.guess, self.trust, strict=True):
            hit, old = guess == place, right[trust]
            right[trust] = old + ((((hit.astype(np.int64) << WHOLE) - old) >> 5) * (guess >= 0))
            after[slot] = 1 + 4 * place + hit * np.minimum((trust & 3) + 1, 3)
        self.last = np.stack((place, self.last[0]))
        self.seen += 1


def _widest(sizes: np.ndarray) -> np.ndarray:
    """How many blocks, longest first, still have an id at each step."""
    return np.searchsorted(-sizes, -np.arange(sizes[0]), "left")


def encode(places: list[np.ndarray]) -> list[np.ndarray]:
    """Digits of each block's places; blocks stand longest first."""
    sizes = np.array([len(p) for p in places])
    n = len(sizes)
    table = np.zeros((sizes[0], n), np.int64)
    for i, p in enumerate(places):
        table[: len(p), i] = p
    digits = np.zeros((sizes[0] * (WHOLE + 1) // 32 + 4, n), np.uint64)
    mixer, width, at, lane = Mixer(n), np.full(n, 1 << 63, np.uint64), np.zeros(n, np.int64), np.arange(n)
    for step, k in enumerate(_widest(sizes)):
        mixer.predict(k)
        start, share = mixer.interval(table[step, :k])
        mixer.learn(table[step, :k])
        unit = width[:k] >> np.uint64(WHOLE)
        low = unit * start.astype(np.uint64)
        digits[at[:k], lane[:k]] += low >> DIGIT
        digits[at[:k] + 1, lane[:k]] += low & LOW
        new = unit * share.astype(np.uint64)
        short = new < (1 << 31)
        width[:k] = np.where(short, new << DIGIT, new)
        at[:k] += short
    for i in range(len(digits) - 1, 0, -1):  # carry
        digits[i - 1] += digits[i] >> DIGIT
    return [column[: end + 2] for column, end in zip((digits & LOW).astype("<u4").T, at, strict=True)]


def decode(digits: list[np.ndarray], sizes: np.ndarray) -> list[np.ndarray]:
    """Places of each block; blocks stand longest first."""
    n = len(sizes)
    table = np.zeros((max(map(len, digits)) + 2, n), np.uint64)
    for i, d in enumerate(digits):
        table[: len(d), i] = d
    out = np.zeros((sizes[0], n), np.int64)
    mixer, width, at, lane = Mixer(n), np.full(n, 1 << 63, np.uint64), np.full(n, 2), np.arange(n)
    value = table[0] << DIGIT | table[1]
    for step, k in enumerate(_widest(sizes)):
        mixer.predict(k)
        unit = width[:k] >> np.uint64(WHOLE)
        point = np.minimum(value[:k] // unit, np.uint64((1 << WHOLE) - 1)).astype(np.int64)
        place = mixer.place_at(point)
        start, share = mixer.interval(place)
        mixer.learn(place)
        out[step, :k] = place
        rest, new = value[:k] - unit * start.astype(np.uint64), unit * share.astype(np.uint64)
        short = new < (1 << 31)
        width[:k] = np.where(short, new << DIGIT, new)
        value[:k] = np.where(short, rest << DIGIT | table[at[:k], lane[:k]], rest)
        at[:k] += short
    return [out[:size, i] for i, size in enumerate(sizes)]
