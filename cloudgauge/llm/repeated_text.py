"""Passages that an earlier document already holds, by parsing each document relative to the others.

The corpus is its own reference. Every block of documents gets an index of its windows, the runs
of ``size`` words, and the indexes of all blocks are merged slice by slice. A document is then
parsed greedily: a factor starts at the first window that an earlier document holds and follows
that document as far as it goes. Windows across the border of two factors are looked up like all
others, so nothing is lost between them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import blocks, utf8
from .shingles import mixed

# Text whose windows share a slice of the index, and text that is parsed together.
SLICE_BYTES, SHELF_BYTES = 16 << 20, 16 << 20

# Spreads regular ids over shelves.
_PRIME = 1_000_003

_random = np.random.default_rng(20260301)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.where(_SPACE, 0, _random.integers(1, 2**63, 256, dtype=np.uint64))
# Multipliers for the position of a byte in its word, which repeat in words of over 4 KB.
_PLACE = _random.integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)
_BASE = int(_random.integers(1, 2**63)) | 1


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each text."""
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= _SPACE[data[:-1]]
    edges = starts[starts < len(data)]
    begins[edges] = solid[edges]
    at = np.flatnonzero(begins)
    hashes = np.empty(len(at), np.uint64)
    for first in range(0, len(at), 1 << 15):  # arrays that fit a processor's cache
        own = at[first:first + (1 << 15)]
        end = at[first + len(own)] if first + len(own) < len(at) else len(data)
        place = np.arange(own[0], end) - np.repeat(own, np.diff(np.append(own, end)))
        hashes[first:first + len(own)] = np.add.reduceat(_BYTE[data[own[0]:end]] * _PLACE[place & 4095], own - own[0])
    return mixed(hashes), np.searchsorted(at, starts)


def windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and where the runs of each text start.

    Words are runs of bytes other than ASCII white space. Two runs of different words have the
    same hash with a chance of 1 in 2**64.
    """
    run, first = _word_hashes(*utf8(texts))
    counts = np.maximum(np.diff(first) - size + 1, 0)
    begin = np.concatenate([[0], np.cumsum(counts)])
    whole = max(0, len(run) - size + 1)
    total, done, length = np.zeros(whole, np.uint64), 0, 1
    while whole and done < size:  # runs of 1, 2, 4 ... words make up the size
        power = np.uint64(pow(_BASE, length, 1 << 64))
        if size & length:
            total = total * power + run[done:done + whole]
            done += length
        run = run[:-length] * power + run[length:]
        length *= 2
    return mixed(total[np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], counts)]), begin


_FOUND = "key int, ids binary, hashes binary, sources binary"


def _rows(keys: np.ndarray, ids: np.ndarray, hashes: np.ndarray, sources: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per distinct key, with its ids, hashes and (if known) sources as bytes."""
    order = np.argsort(keys.astype(np.min_scalar_type(int(keys.max(initial=0)))), kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    cuts = list(zip(starts, np.append(starts[1:], len(keys))))
    columns = {name: pa.array([None if column is None else column[order[a:b]].tobytes() for a, b in cuts], pa.binary())
               for name, column in (("ids", ids), ("hashes", hashes), ("sources", sources))}
    return pa.RecordBatch.from_pydict({"key": keys[order[starts]].astype(np.int32), **columns})


def _first_holders(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id with the hash of each row, and one row for each hash."""
    order = np.argsort(hashes, kind="stable")
    new = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
    holders = np.empty_like(ids)
    holders[order] = np.repeat(np.minimum.reduceat(ids[order], new), np.diff(np.append(new, len(ids))))
    return holders, order[new]


def _shelf(ids: np.ndarray, shelves: int) -> np.ndarray:
    return ids % _PRIME % shelves


def _indexed(size: int, slices: int, shelves: int):
    """The index of each block of documents: the first id that holds each window.

    Entries go to the slice of their hash. Windows that an earlier document of the same block
    holds need no index and go to the shelf of their document (numbered after the slices), so a
    window found everywhere has one entry per block.
    """
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            block = block.take(pc.sort_indices(block["id"]))
            hashes, begin = windows(block["text"], size)
            if not len(hashes):
                continue
            ids = np.repeat(block["id"].to_numpy(), np.diff(begin))
            holders, first = _first_holders(ids, hashes)
            first.sort()
            place = (hashes[first] >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
            yield _rows(place.astype(np.int64), ids[first], hashes[first])
            later = ids > holders
            if later.any():
                yield _rows(slices + _shelf(ids[later], shelves), ids[later], hashes[later], holders[later])

    return index


def _looked_up(slices: int, shelves: int):
    """Merge the indexes of all blocks and send each document the windows that an earlier one holds."""
    def look_up(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        slice_number = key[0].as_py()
        if slice_number >= slices:
            return rows.set_column(0, "key", pc.subtract(rows["key"], pa.scalar(slices, pa.int32())))
        ids, hashes = (np.frombuffer(b"".join(rows[name].to_pylist()), kind)
                       for name, kind in (("ids", np.int64), ("hashes", np.uint64)))
        holders, _ = _first_holders(ids, hashes)
        later = np.flatnonzero(ids > holders)
        later = later[np.argsort(ids[later], kind="stable")]
        return pa.Table.from_batches([_rows(_shelf(ids[later], shelves), ids[later], hashes[later], holders[later])])

    return look_up


def _factors(found: np.ndarray, sources: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy parse of one document: first word, length and source of each factor.

    ``found`` are the ascending places of windows that the document at the same place in
    ``sources`` holds.
    """
    new = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(sources) != 0)))
    lengths = np.diff(np.append(new, len(found))) + size - 1
    return list(zip(found[new].tolist(), lengths.tolist(), sources[new].tolist()))


class Shelf:
    """What is known of the documents of one shelf: windows, by document, and who holds them."""

    def __init__(self, rows: list[pa.RecordBatch]):
        ids, hashes, sources = (
            np.frombuffer(b"".join(value for batch in rows for value in batch[name].to_pylist()), kind)
            for name, kind in (("ids", np.int64), ("hashes", np.uint64), ("sources", np.int64)))
        order = np.lexsort((hashes, ids))
        self.hashes, self.sources = hashes[order], sources[order]
        self.ids, starts = np.unique(ids[order], return_index=True)
        self.starts = np.append(starts, len(ids))

    def parse(self, texts: pa.RecordBatch, size: int) -> pa.RecordBatch:
        """The factors of each text and the words that none of them covers."""
        ids = texts["id"].to_numpy()
        known = np.flatnonzero(np.isin(ids, self.ids))
        factors: list[list[tuple[int, int, int]]] = [[] for _ in ids]
        hashes, begin = windows(texts["text"].take(pa.array(known)), size)
        for n, at, end in zip(known, begin[:-1], begin[1:]):
            doc = np.searchsorted(self.ids, ids[n])
            own = slice(self.starts[doc], self.starts[doc + 1])
            place = np.minimum(np.searchsorted(self.hashes[own], hashes[at:end]), own.stop - own.start - 1)
            found = np.flatnonzero(self.hashes[own][place] == hashes[at:end])
            factors[n] = _factors(found, self.sources[own][place[found]], size) if len(found) else []
        kept, counts = [], []
        for text, covered in zip(texts["text"].to_pylist(), factors):
            words = (text or "").encode().split()
            counts.append(len(words))
            if covered:
                keep = np.ones(len(words), bool)
                for first, length, _ in covered:
                    keep[first:first + length] = False
                words = list(compress(words, keep.tolist()))
            counts[-1] = (counts[-1], len(words))
            kept.append(b" ".join(words))
        spans = [[{"first": a, "length": b, "source_id": c} for a, b, c in own] for own in factors]
        return pa.RecordBatch.from_arrays(
            [texts["id"], pa.array([n for n, _ in counts], pa.int64()), pa.array([n - left for n, left in counts], pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string()), pa.array(spans, _SPANS)],
            ["doc_id", "n_words", "n_removed", "kept_text", "factors"])


_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("length", pa.int64()), ("source_id", pa.int64())]))


def _parsed(size: int):
    """Parse texts that follow what is known of their shelf."""
    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, shelf, number = [], None, None
        for batch in batches:
            edges = np.flatnonzero(np.diff(batch["key"].to_numpy() * 2 + batch["is_text"].to_numpy(zero_copy_only=False))) + 1
            for first, last in zip([0, *edges], [*edges, len(batch)]):
                rows = batch.slice(first, last - first)
                if not len(rows):
                    continue
                if rows["key"][0].as_py() != number:
                    known, shelf, number = [], None, rows["key"][0].as_py()
                if not rows["is_text"][0].as_py():
                    known.append(rows)
                    continue
                shelf = shelf or Shelf(known)
                for block in blocks([rows], "text"):
                    yield shelf.parse(block, size)

    return parse


def remove_repeated_text(docs: DataFrame, size: int = 13) -> DataFrame:
    """Take out of each document of ``docs`` (``doc_id, text``) what an earlier one already holds.

    Documents are in the order of their ids. A word goes if it is part of ``size`` consecutive
    words that also stand in a document with a smaller id, whatever is removed from that one.
    Words are separated by ASCII white space and compared as they are.

    Returns ``doc_id, n_words, n_removed``, ``kept_text`` (the other words, joined by one space) and
    ``factors``: the runs found elsewhere, each with its ``first`` word (from 0), ``length`` and an
    earlier document that holds it, ``source_id``. Rows that share an id do not count as earlier than each
    other. A null id comes after all others. A null text has no words.
    """
    last = (1 << 63) - 1
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("id"), "text")
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices, shelves = math.ceil(volume / SLICE_BYTES) or 1, math.ceil(volume / SHELF_BYTES) or 1
    found = (docs.mapInArrow(_indexed(size, slices, shelves), _FOUND)
             .groupBy("key").applyInArrow(_looked_up(slices, shelves), _FOUND))
    none = F.lit(None)
    texts = docs.select(F.pmod(F.pmod("id", F.lit(_PRIME)), F.lit(shelves)).cast("int").alias("key"), F.lit(True).alias("is_text"),
                        "id", "text", *(none.cast("binary").alias(name) for name in ("ids", "hashes", "sources")))
    known = found.select("key", F.lit(False).alias("is_text"), none.cast("long").alias("id"), none.cast("string").alias("text"),
                         "ids", "hashes", "sources")
    return (known.union(texts).repartition("key").sortWithinPartitions("key", "is_text")
            .mapInArrow(_parsed(size), "doc_id long, n_words long, n_removed long, kept_text string, "
                                       "factors array<struct<first: long, length: long, source_id: long>>")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(last))))
