"""Near duplicates against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cloudgauge.llm import near_dedup
from cloudgauge.llm.components import connected_components
from cloudgauge.llm.near_dedup import drop_near_duplicates, near_duplicates

DOCS = "doc_id long, text string, id string"


def shingle_set(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_finds_edited_copies_and_leaves_others(spark):
    rng = random.Random(3)
    passage = " ".join(f"common{n}" for n in range(30))
    texts = []
    for group in range(30):
        words = [f"w{rng.randrange(5000)}" for _ in range(200)]
        for copy in range(rng.choice([1, 2, 6])):
            edited = list(words)
            for _ in range(copy % 3):
                edited[rng.randrange(200)] = f"edit{rng.random()}"
            texts.append((group, " ".join(edited)))
    texts += [(100 + n, f"{passage} only{n} " + " ".join(f"u{rng.random()}" for _ in range(20))) for n in range(60)]
    rng.shuffle(texts)
    rows = [(n, text, "x") for n, (_, text) in enumerate(texts)]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, DOCS).repartition(5)).collect()}
    first = {}
    for n, (group, _) in enumerate(texts):
        first.setdefault(group, n)
    assert found == {n: first[group] for n, (group, _) in enumerate(texts)}


def test_copies_are_found_in_groups_of_any_size(spark):
    """Edited copies that make up a third of the rows, so their shared shingles are frequent."""
    rng = random.Random(8)
    words = [f"w{n}" for n in range(200)]
    texts = [" ".join(words)]
    for copy in range(99):
        edited = list(words)
        for at in (30, 90, 150):
            edited[at + copy % 20] = f"edit{copy}at{at}"
        texts.append(" ".join(edited))
    texts += [" ".join(f"u{rng.random()}" for _ in range(200)) for _ in range(200)]
    found = near_duplicates(spark.createDataFrame([(n, t, "") for n, t in enumerate(texts)], DOCS)).collect()
    assert {r.doc_id: r.class_id for r in found} == {n: 0 if n < 100 else n for n in range(300)}


def test_left_over_buckets_are_compared_in_blocks(spark, monkeypatch):
    """Where no leader is like the texts of its bucket, every link comes from the blocks."""
    monkeypatch.setattr(near_dedup, "_alike", lambda pairs, *_: pairs.where("false"))
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 3)
    words = [f"w{n}" for n in range(300)]
    rows = [(n, " ".join(words[:n * 7] + [f"edit{n}"] + words[n * 7 + 1:]), "") for n in range(20)]
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.class_id, r.class_size) for r in found} == {(0, 1), (1, 19)}


@pytest.mark.parametrize("rows, classes", [
    ([], []),
    ([(1, None, ""), (2, "", ""), (3, " \n", ""), (4, "one", ""), (5, "ONE", "")], [1, 1, 1, 4, 4]),
    ([(1, "a b c d e f", ""), (1, "a b c d e f", "")], [1, 1]),
])
def test_odd_rows(spark, rows, classes):
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted(r.class_id for r in near_duplicates(docs).collect()) == classes
    assert drop_near_duplicates(docs).select("doc_id").distinct().count() == len(set(classes))


def test_samples_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(1)
    sampler = near_dedup.Sampler(64, 16)
    hashes = rng.integers(0, 2**63, 300, dtype=np.uint64)
    one, other = rng.uniform(0.2, 3, 300).astype(np.float32), rng.uniform(0.2, 3, 300).astype(np.float32)
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert abs((sampler.samples(hashes, one) == sampler.samples(hashes, other)).mean() - expected) < 0.06


def test_components_of_a_long_chain(spark):
    links = [(n, n + 1) for n in range(0, 60)] + [(100, 101), (7, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{n: 0 for n in range(61)}, 100: 100, 101: 100}
