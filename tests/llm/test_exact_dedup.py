"""Exact duplicates against grouping in Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from cloudgauge.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

DOCS = "doc_id long, text string, size string"


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
             hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows}


def test_groups_of_any_size_spread_over_partitions(spark):
    random.seed(5)
    texts = ["same"] * 400 + ["prefix " * 20 + str(n % 70) for n in range(200)] + [None, "", "é", "é", "Same", "same "]
    rows = [(n, text, "x") for n, text in enumerate(random.sample(texts, len(texts)))]
    found = exact_duplicates(spark.createDataFrame(rows, DOCS).repartition(7)).collect()
    assert {tuple(r) for r in found} == expected(rows)


def test_repeated_rows_keep_one(spark):
    rows = [(1, "a", ""), (1, "a", ""), (None, "a", ""), (2, "b", "")]
    found = exact_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.keep_id, r.group_size) for r in found) == [(1, 3)] * 3 + [(2, 1)]
    assert sum(r.kept for r in found) == 2


@pytest.mark.parametrize("rows", [[], [(3, None, None)]])
def test_small_tables(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    assert exact_duplicates(docs).count() == len(rows)
    assert [tuple(r) for r in drop_exact_duplicates(docs).collect()] == rows
