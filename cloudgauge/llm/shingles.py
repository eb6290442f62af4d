"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from .common import utf8

_RANDOM = np.random.default_rng(20260101)
# A random number for each byte: upper-case ASCII letters share their lower-case value,
# white space and control characters count 0 and end a word.
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[:33] = 0
# Multipliers for the position of a byte in its word, which repeat in words of over 4 KB.
_PLACE = _RANDOM.integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)
_ORDER = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each text."""
    value = _BYTE[data]
    solid = value != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = starts[(starts < len(data))]
    begins[edges] = solid[edges]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    lengths = np.diff(np.append(at, len(data)))
    place = np.arange(at[0], len(data)) - np.repeat(at, lengths)
    value = value[at[0]:] * _PLACE[place & 4095]
    return mixed(np.add.reduceat(value, at - at[0])), np.searchsorted(at, starts)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in ``texts``, and where each text's runs start.

    Words are separated by ASCII white space; ASCII letters count the same in either case.
    A text of fewer words has one shingle of all of them, a text without words none.
    """
    data, starts = utf8(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    words, first = _words(data, starts)
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    end = np.repeat(first[1:], runs)
    out = np.zeros(len(at), np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    for n in range(size):
        out += np.where(at + n < end, padded[at + n], 0).astype(np.uint64) * _ORDER[n]
    return mixed(out), begin
