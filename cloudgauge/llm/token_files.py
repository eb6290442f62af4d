"""Token ids of whole corpora in a compact file format.

A token file is a Parquet table whose records are blocks of whole documents, in ascending
order of ``doc_id``:

- ``doc_ids``, ``n_tokens``: the documents of the block and how many ids each has;
- ``ranked``: the distinct ids of the block, most frequent first, as 32-bit integers;
- ``data``: for each token its place in ``ranked``, in 1 to 4 bytes, low byte first;
- ``control``: those lengths less one, two bits each, four to a byte from the low bits up.

Integers are little-endian. A block can be read on its own, and the files can lie in any
store that Spark writes to.
"""

from __future__ import annotations

import functools
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import filterfalse, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import blocks, running_total, saved

# Text of one block; a longer document forms its own.
BLOCK_TEXT_BYTES = 4 << 20

# Words whose ids a worker remembers before it starts afresh, at about 150 bytes each.
REMEMBERED_WORDS = 1_000_000

# New words that go through the tokenizer as one text.
JOINED_WORDS = 200

_SPACED_WORD = re.compile(r" \S+")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_WIDE_SPACE = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]{2}"

# The four lengths that each control byte stands for.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.int64)

_FILE = "doc_ids array<long>, n_tokens array<long>, ranked binary, control binary, data binary"


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``ranked``, ``control`` and ``data`` of a run of ids."""
    counts = np.bincount(ids) if len(ids) else np.empty(0, np.int64)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    place = np.empty(len(counts), "<u4")
    place[ranked] = np.arange(len(ranked))
    places = place[ids]
    extra = (places > 0xFF).astype(np.uint8) + (places > 0xFFFF) + (places > 0xFFFFFF)
    data = places.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    lengths = np.append(extra, np.zeros(-len(extra) % 4, np.uint8)).reshape(-1, 4)
    control = (lengths << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return ranked.tobytes(), control.tobytes(), data.tobytes()


def unpack(ranked: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    at = np.cumsum(lengths) - lengths
    data = np.frombuffer(data, np.uint8)
    places = data[at].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(lengths > byte)
        places[longer] |= data[at[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return np.frombuffer(ranked, "<u4")[places]


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word only once.

    Such a tokenizer never joins text across a single space between two words. Texts are cut
    there, and the pieces go through the tokenizers library. Added tokens that a text names,
    such as ``<|endoftext|>``, get their own ids; they must not hold spaces or take in those
    around them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_word[[n for token, n in vocabulary.items() if token[0] == "\u0120"]] = True  # a space
        # Many tokenizers also take a single line break by itself, so that lines can be cut there.
        lines = [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str("a.\nb")]
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids if len(lines) == 4 else []
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _store(self, pieces: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        """Keep the ids of new ``pieces``, given one after the other with where each piece ends."""
        self.slots.update(zip(pieces, range(len(self.ends) - 1, len(self.ends) - 1 + len(pieces))))
        self.ends.frombytes((ends + len(self.ids)).astype(np.int64).tobytes())
        self.ids.frombytes(ids.astype(np.uint32).tobytes())

    def _slots_of(self, pieces: list[str]) -> np.ndarray:
        """Where the ids of each piece are kept, after encoding the new ones.

        New words with a space before them are encoded many at a time: only the first token of
        each starts with a space, which tells them apart. Words that hold an added token are
        encoded alone.
        """
        slots = np.fromiter(map(self.slots.get, pieces, repeat(-1)), np.int64, len(pieces))
        unknown = np.flatnonzero(slots < 0)
        if not len(unknown):
            return slots
        missing = [pieces[n] for n in unknown.tolist()]
        new = list(dict.fromkeys(missing))
        words = list(filter(_SPACED_WORD.fullmatch, new))
        everything = "".join(words)
        if named := [token for token in self.added if token in everything]:
            words = [w for w in words if not any(token in w for token in named)]
        joined = ["".join(words[n:n + JOINED_WORDS]) for n in range(0, len(words), JOINED_WORDS)]
        if words:
            ids = np.concatenate([e.ids for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
            begins = np.flatnonzero(self.starts_word[ids])
            if len(begins) == len(words):  # else the vocabulary joins words, and each is encoded alone
                self._store(words, ids, np.append(begins[1:], len(ids)))
        if others := list(filterfalse(self.slots.__contains__, new)):
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
            self._store(others, np.array([n for ids in encoded for n in ids]), np.cumsum([len(ids) for ids in encoded]))
        slots[unknown] = np.fromiter(map(self.slots.__getitem__, missing), np.int64, len(missing))
        return slots

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of ids of each text. Null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        wide = pc.match_substring_regex(texts, _WIDE_SPACE).to_numpy(zero_copy_only=False)
        if wide.any() and not wide.all():  # only texts with such space take the slower way
            parts = [self.encode(texts.filter(pa.array(mask))) for mask in (~wide, wide)]
            ids, counts = (np.concatenate(values) for values in zip(*parts))
            place = np.argsort(np.argsort(wide, kind="stable"))
            starts, counts = (np.cumsum(counts) - counts)[place], counts[place]
            return ids[np.arange(len(ids)) + np.repeat(starts - np.cumsum(counts) + counts, counts)], counts
        if not wide.any() and len(self.line_break) == 1 and pc.any(pc.match_substring(texts, "\n")).as_py():
            lines = pc.split_pattern(texts, "\n")
            last = np.cumsum(pc.list_value_length(lines).to_numpy()) - 1
            ids, counts = self.encode(lines.flatten())
            ends = np.cumsum(counts)
            breaks = np.ones(len(counts), np.int64)
            breaks[last] = 0
            total = np.cumsum(counts + breaks)[last]
            return np.insert(ids, ends[breaks == 1], self.line_break[0]), np.diff(total, prepend=0)
        if wide.any():
            split = pa.array([_BETWEEN_WORDS.split(t) for t in texts.to_pylist()], pa.large_list(pa.large_string()))
        else:
            split = pc.split_pattern(texts, " ")
        first = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        counts = pc.list_value_length(split).to_numpy()
        words = pc.dictionary_encode(split.flatten())
        if len(self.slots) > REMEMBERED_WORDS:
            self._forget()
        blank = pa.scalar("", pa.large_string())
        spaced = pc.binary_join_element_wise(blank, words.dictionary, pa.scalar(" ", pa.large_string()))
        # The first word of a text has no space before it, and comes after the others here.
        leading = split.flatten().take(pa.array(first)).to_pylist()
        word = words.indices.to_numpy().copy()
        word[first] = len(spaced) + np.arange(len(first))
        slots = self._slots_of(spaced.to_numpy(zero_copy_only=False).tolist() + leading)
        ends = np.frombuffer(self.ends, np.int64)
        begins, lengths = ends[slots], (ends[slots + 1] - ends[slots])[word]
        total = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(begins[word] - total[:-1], lengths)
        at += np.arange(total[-1])
        ids = np.frombuffer(self.ids, np.uint32)[at]
        return ids, np.diff(total[np.append(first, first[-1] + counts[-1])])


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode the texts of ``docs`` (``doc_id, text``) and write them as a new token file.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file (on every worker); ``end_id``
    closes each document. Null texts are empty and have the end id only. Rows are
    range-partitioned by ``doc_id``; null ids come first, repeated rows are written each.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_TEXT_BYTES):
            ids, counts = _encoder(tokenizer).encode(block["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            ranked, control, data = pack(ids)
            yield pa.RecordBatch.from_pydict({
                "doc_ids": pa.array([block["doc_id"].to_pylist()], pa.list_(pa.int64())),
                "n_tokens": [counts + 1], "ranked": [ranked], "control": [control], "data": [data]})

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, _FILE).write.parquet(path))


def read_blocks(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """The documents of each block in ``batch`` and their ids, end ids included."""
    for doc_ids, counts, *packed in zip(*(batch[name] for name in ("doc_ids", "n_tokens", "ranked", "control", "data"))):
        ends = np.cumsum(counts.values.to_numpy())
        ids = unpack(*(part.as_buffer() for part in packed), int(ends[-1]))
        yield doc_ids.as_py(), np.split(ids, ends[:-1])


def token_index(files: DataFrame) -> DataFrame:
    """Where each document of a token file lies and a checksum of its ids.

    Reads and decodes every block. Returns ``doc_id, start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit integers).
    """
    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, ids in read_blocks(batch):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array(map(len, ids), pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64())})

    # Saved, as sorting by id reads its input twice.
    found = saved(files.mapInArrow(check, "doc_id long, n_tokens long, ids_crc32 long"))
    return running_total(found, [F.col("doc_id")], "n_tokens", "start").select(
        "doc_id", F.col("start").cast("long").alias("start"), "n_tokens", "ids_crc32")
