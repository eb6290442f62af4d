"""Removing repeated passages against looking up every run of words in Python."""

from __future__ import annotations

import random
import re

import pytest

from cloudgauge.llm import repeated_text
from cloudgauge.llm.repeated_text import remove_repeated_text

DOCS = "doc_id long, text string, key string"


def plainly(rows, size):
    """``(doc_id, n_words, n_removed, kept_text)`` of each row."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, _ in rows]
    first = {}
    for (doc_id, *_), own in zip(rows, words):
        for n in range(len(own) - size + 1):
            run = tuple(own[n:n + size])
            first[run] = min(first.get(run, doc_id), doc_id)
    out = []
    for (doc_id, *_), own in zip(rows, words):
        gone = {n + i for n in range(len(own) - size + 1) if first[tuple(own[n:n + size])] < doc_id for i in range(size)}
        out.append((doc_id, len(own), len(gone), " ".join(w for n, w in enumerate(own) if n not in gone)))
    return sorted(out)


@pytest.mark.parametrize("volume", [1 << 24, 3000])
def test_equals_looking_up_every_run(spark, monkeypatch, volume):
    monkeypatch.setattr(repeated_text, "SLICE_BYTES", volume)
    monkeypatch.setattr(repeated_text, "SHELF_BYTES", volume)
    rng = random.Random(9)
    passages = [[f"p{n}w{i}" for i in range(rng.choice([12, 13, 14, 40]))] for n in range(12)]
    rows = []
    for doc_id in rng.sample(range(1000), 300):
        words = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(passages[:2] * 8 + passages)
            cut = rng.choice([0, 0, 3])
            words += passage[cut:] + [f"x{rng.randrange(10**9)}" for _ in range(rng.choice([0, 0, 1, 20]))]
        rows.append((doc_id, "".join(w + rng.choice([" ", "\n", " \t", "\v"]) for w in words), ""))
    found = remove_repeated_text(spark.createDataFrame(rows, DOCS).repartition(7)).collect()
    assert sorted(tuple(r)[:4] for r in found) == plainly(rows, 13)
    texts = {i: text.split() for i, text, _ in rows}
    for row in found:
        for factor in row.factors:
            run = texts[row.doc_id][factor.first:factor.first + factor.length]
            assert factor.source_id < row.doc_id and factor.length >= 13
            assert f" {' '.join(run[:13])} " in f" {' '.join(texts[factor.source_id])} "


@pytest.mark.parametrize("rows", [
    [],
    [(1, None, ""), (2, "", ""), (3, " \n ", ""), (4, "a  b", "")],
    [(5, "a b c d", ""), (5, "a b c d", ""), (6, "b c d e", ""), (7, "B C D", ""), (8, "b c d e", ""), (9, "\x00b c d \x1c e", "")],
    [(1, "a a a a a", ""), (2, "a a a", ""), (3, "a a", ""), (0, "é ü ß", ""), (4, "x é ü ß y", "")],
])
def test_odd_rows(spark, rows):
    found = remove_repeated_text(spark.createDataFrame(rows, DOCS), size=3).collect()
    assert sorted(tuple(r)[:4] for r in found) == plainly(rows, 3)


def test_null_ids_come_last_and_long_texts_are_read_whole(spark):
    long = " ".join(f"w{n}" for n in range(300_000))
    rows = [(None, long + " end", ""), (None, "a b c", ""), (1, long, ""), (None, "a b c", "")]
    found = {(r.doc_id, r.n_words): r.n_removed for r in remove_repeated_text(spark.createDataFrame(rows, DOCS), 3).collect()}
    assert found == {(1, 300_000): 0, (None, 300_001): 300_000, (None, 3): 0}
