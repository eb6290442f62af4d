"""Token files and SentencePiece ids against the libraries."""

from __future__ import annotations

import hashlib
import os
import random
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cloudgauge.llm.queries import BYTE_BPE, PIECE_BPE, tokenizer_path
from cloudgauge.llm.sentencepiece_codec import decode_ids, encode_texts
from cloudgauge.llm.token_files import WordEncoder, pack, token_index, unpack, write_tokens

DOCS = "doc_id long, text string, ids string"
TEXTS = [
    None, "", " ", "one", "Two words. Two, words; it's", "  lead  and\n\nlines\t\ttabs \n x ", "x " * 40,
    "<|endoftext|> is text", "foo <|endoftext|> bar", "a<|endoftext|>b  <|endoftext|>  c <|endoftext|>", "ÀÉ 日本語 text ▁ odd  space ", "a" * 700, ("lorem ipsum dolor " * 60) + "end.",
    "é" * 90 + " 1234 !!! ",
]


@given(st.lists(st.integers(0, 70_000)))
@settings(max_examples=100, deadline=None)
def test_pack_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert np.array_equal(unpack(*pack(ids), len(ids)), ids)


def test_pack_more_than_two_bytes():
    ids = np.random.default_rng(0).permutation(70_000).astype(np.uint32)
    assert np.array_equal(unpack(*pack(ids), len(ids)), ids)


def test_known_words_are_looked_up_once():
    class Counted(dict):
        lookups = 0

        def _count(self, found):
            Counted.lookups += 1
            return found

        def get(self, *args):
            return self._count(super().get(*args))

        def __getitem__(self, key):
            return self._count(super().__getitem__(key))

        def __contains__(self, key):
            return self._count(super().__contains__(key))

    encoder, texts = WordEncoder(tokenizer_path(BYTE_BPE)), pa.array(["some words and some more", "words"])
    first = encoder.encode(texts)
    encoder.slots = Counted(encoder.slots)
    assert all(map(np.array_equal, encoder.encode(texts), first))
    assert first[0].tolist() == [n for t in texts.to_pylist() for n in encoder.tokenizer.encode(t, add_special_tokens=False).ids]
    assert Counted.lookups <= 4 + 1 + 2  # distinct words after a space, and the first word of each text


@pytest.mark.parametrize("rows", [[], [(n * 3 % 12, text, "") for n, text in enumerate(TEXTS * 1)]])
def test_token_files_hold_the_library_s_ids(spark, tmp_path, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    path = os.path.join(tmp_path, uuid.uuid4().hex)
    write_tokens(spark.createDataFrame(rows, DOCS), path, tokenizer_path(BYTE_BPE), 2)
    found = token_index(spark.read.parquet(path)).collect()
    checks = sorted((doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for doc_id, ids in (
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]) for doc_id, text, _ in rows))
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == checks
    before = 0
    for row, (doc_id, *_) in zip(sorted(found, key=lambda r: r.start), checks):
        assert (row.doc_id, row.start) == (doc_id, before)  # documents lie in the order of their ids
        before += row.n_tokens


@pytest.mark.parametrize("chunk, fan", [(5, 2), (5, 7), (64, 64), (1 << 16, 64)])
def test_sentencepiece_ids_do_not_depend_on_chunks(spark, chunk, fan):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_BPE))
    texts = TEXTS + ["".join(random.Random(n).choices("abc de  \nfé", k=300)) for n in range(10)]
    docs = spark.createDataFrame([(n, t, "") for n, t in enumerate(texts)] + [(3, texts[3], "")], DOCS)
    decoded = decode_ids(encode_texts(docs, tokenizer_path(PIECE_BPE), chunk, fan), tokenizer_path(PIECE_BPE)).collect()
    assert len(decoded) == len(texts) + 1
    for row in decoded:
        text = texts[row.doc_id] or ""
        assert row.ids == model.encode(text)
        assert hashlib.sha256(row.text.encode()).digest() == hashlib.sha256(text.replace("▁", " ").encode()).digest()


def test_no_texts(spark):
    docs = spark.createDataFrame([], DOCS)
    assert encode_texts(docs, tokenizer_path(PIECE_BPE)).count() == 0
