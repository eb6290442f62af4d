"""Trigram inverted index over a block of texts, and trigram conditions of regular expressions."""

from __future__ import annotations

import itertools
from re import _constants as ops
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa

from .common import utf8

# True (any text may match), a trigram, or ("and" | "or", (condition, ...)).
Condition = bool | bytes | tuple

# A stretch of a pattern is spelled out into at most this many exact strings.
SPELLINGS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _join(kind: str, parts: list[Condition]) -> Condition:
    if kind == "or" and True in parts:
        return True
    parts = list(dict.fromkeys(p for p in parts if p is not True))
    if not parts:
        return True
    return parts[0] if len(parts) == 1 else (kind, tuple(parts))


def _holding_one_of(strings: list[str]) -> Condition:
    words = [s.encode() for s in strings]
    return _join("or", [_join("and", [w[i:i + 3] for i in range(len(w) - 2)]) for w in words])


def _spell(op, value) -> tuple[list[str] | None, Condition]:
    """The exact strings that one element of a pattern matches, or None and a condition."""
    if op is ops.LITERAL and value < 128:
        return [chr(value).lower()], True
    if op is ops.IN and all(o is ops.LITERAL and v < 128 for o, v in value):
        return sorted({chr(v).lower() for _, v in value}), True
    if op is ops.SUBPATTERN:
        return _parse(value[3])
    if op is ops.BRANCH:
        branches = [_parse(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in branches):
            return [s for strings, _ in branches for s in strings], True
        return None, _join("or", [c if s is None else _holding_one_of(s) for s, c in branches])
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT):
        low, high, body = value
        strings, needed = _parse(body)
        if (low, high) == (0, 1) and strings is not None:
            return ["", *strings], True
        if low:
            return None, needed if strings is None else _holding_one_of(strings)
    if op is ops.AT:
        return [""], True
    return None, True


def _parse(items) -> tuple[list[str] | None, Condition]:
    """Exact strings of a whole pattern if they are few, else None and its condition."""
    run, complete, found = [""], True, []
    for op, value in items:
        strings, needed = _spell(op, value)
        if strings is not None and len(run) * len(strings) <= SPELLINGS:
            run = [a + b for a, b in itertools.product(run, strings)]
        else:
            found += [_holding_one_of(run), needed]
            run, complete = strings or [""], False
    if complete:
        return run, True
    return None, _join("and", [*found, _holding_one_of(run)])


def condition(pattern: str) -> Condition:
    """Trigrams (letters in lower case) that every match of ``pattern`` holds; True if none."""
    strings, needed = _parse(regex_parser.parse(pattern))
    return needed if strings is None else _holding_one_of(strings)


def trigrams_of(needed: Condition) -> set[bytes]:
    """Every trigram that a condition names."""
    if isinstance(needed, tuple):
        return set().union(*map(trigrams_of, needed[1]))
    return {needed} if isinstance(needed, bytes) else set()


class TrigramIndex:
    """Rows of a block of texts by the trigrams they hold, for a fixed set of trigrams."""

    def __init__(self, trigrams: set[bytes]):
        self.slots = {t: n for n, t in enumerate(sorted(trigrams), 1)}
        self._slot_of = np.zeros(1 << 24, np.uint16)
        for trigram, slot in self.slots.items():
            self._slot_of[int.from_bytes(trigram, "big")] = slot
        self._postings: dict[int, np.ndarray] = {}
        self.rows = 0

    def fill(self, texts: pa.Array) -> None:
        """Index ``texts`` in place of the last block."""
        data, starts = utf8(texts)
        low = _LOWER[data].astype(np.uint32)
        codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:] if len(low) > 2 else low[:0]
        slots = self._slot_of[codes]
        at = np.flatnonzero(slots)
        row = np.searchsorted(starts, at, "right") - 1
        inside = at + 2 < starts[row + 1]  # not across two texts
        found = np.unique(slots[at[inside]].astype(np.int64) << 40 | row[inside])
        slot, row = found >> 40, found & ((1 << 40) - 1)
        ends = np.searchsorted(slot, np.arange(len(self.slots) + 2))
        self._postings = {s: row[ends[s]:ends[s + 1]] for s in self.slots.values()}
        self.rows = len(texts)

    def candidates(self, needed: Condition) -> np.ndarray:
        """Rows that may match: postings intersected and merged as ``needed`` says."""
        if needed is True:
            return np.arange(self.rows)
        if isinstance(needed, bytes):
            return self._postings[self.slots[needed]]
        kind, parts = needed
        rows = self.candidates(parts[0])
        for part in parts[1:]:
            merge = np.intersect1d if kind == "and" else np.union1d
            rows = merge(rows, self.candidates(part))
        return rows
