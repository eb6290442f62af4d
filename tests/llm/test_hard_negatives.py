"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cloudgauge.llm import hard_negatives as module
from cloudgauge.llm.hard_negatives import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, key string"


def all_pairs(rows, asks, k=5):
    rows = [(i, np.floor(np.array(v, float) * 256).astype(int), label) for i, v, label, _ in rows]
    found = set()
    for a, anchor, own in rows:
        if asks(a):
            scored = sorted((-int(v @ anchor), i, label) for i, v, label in rows)
            positives = [(i, -s) for s, i, label in scored if label == own and i != a][:k]
            for positive, best in positives:
                window = [(i, -s) for s, i, label in scored if label != own and 80 * best <= -100 * s <= 100 * best][:k]
                found |= {(a, positive, n + 1, i, best, s) for n, (i, s) in enumerate(window)}
    return found


@pytest.mark.parametrize("sizes", [(8192, 64, 4096), (40, 2, 3)])
def test_equals_scoring_every_pair(spark, monkeypatch, sizes):
    for name, value in zip(("BLOCK_ROWS", "GROUP_BLOCKS", "ANCHOR_ROWS"), sizes):
        monkeypatch.setattr(module, name, value)
    random = np.random.default_rng(6)
    vectors = (random.normal(size=(400, 20)) * np.geomspace(1, 0.05, 20)).astype(np.float32)
    vectors[100:230] = vectors[3]  # copies that tie, a third of all rows
    rows = [(n, v.tolist(), int(random.integers(4)), "") for n, v in enumerate(vectors)]
    found = hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(6), F.col("vec_id") % 20 == 0).collect()
    expected = all_pairs(rows, lambda n: n % 20 == 0)
    assert len(found) == len(expected) > 100
    assert {tuple(r) for r in found} == expected


def test_rows_that_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [0.9, 5.0], 2, ""), (3, [0.5, 0.0], 2, ""),
            (4, [0.95, None], 2, ""), (5, None, 2, ""), (6, [0.95, 0.0], None, ""), (None, [0.95, 0.0], 2, ""),
            (7, [float("nan"), 0.0], 2, ""), (8, [0.9], 2, ""), (9, [], 2, "")]
    found = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 230 * 256)]
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, [1.0], 1, "")], VECTORS)
    assert hard_negatives(alone, F.lit(True)).count() == 0
