"""Mixing sources: word counts, targets shared step by step, and what is taken."""

from __future__ import annotations

import re

import pytest

from cloudgauge.llm.mixing import mix_sources, word_count

DOCS = "doc_id long, source string, text string, size int"


def shared_out(sizes: dict, weights=(5, 2, 1), share=1.5, epochs=2.0) -> dict:
    """Targets by handing out the excess again and again."""
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, left, open_names = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and open_names:
        total, spare = sum(weight[n] for n in open_names), 0.0
        for name in list(open_names):
            target[name] += left * weight[name] / total
            if target[name] >= epochs * sizes[name]:
                spare += target[name] - epochs * sizes[name]
                target[name] = epochs * sizes[name]
                open_names.discard(name)
        left = spare
    return target


def test_word_count(spark):
    texts = [None, "", " ", "a", " a", "a ", " a \t\r\n b\v\fc ", "a b", "\n\n", "ä ö"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in rows.select(word_count(rows.text)).collect()]
    assert found == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_targets_and_totals(spark):
    rows = [(n, [None, "b", "a", "B", "ä", "z"][n * n % 6], "w " * (n % 90), n) for n in range(1200)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mix_sources(docs).collect()
    sizes, taken = {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.taken <= 2 * r.size
    targets = shared_out(sizes)
    for r in found:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert abs(taken[r.source] - r.target) <= 45
    assert {tuple(r) for r in found} == {tuple(r) for r in mix_sources(docs.repartition(5)).collect()}


@pytest.mark.parametrize("rows", [[], [(1, None, None, 0)], [(1, "a", "one two", 0), (1, "a", "one two", 0)]])
def test_small_tables(spark, rows):
    found = mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    assert sum(r.taken for r in found) in (0, 6)
