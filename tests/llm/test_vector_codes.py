"""Vector codes against plain k-means in numpy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from cloudgauge.llm import vector_codes
from cloudgauge.llm.vector_codes import compress_vectors

VECTORS = "vec_id long, embedding array<float>, label int, entry string"


def plain_codes(vectors, parts, entries, rounds):
    """``(code, error)`` of each row, and the codebooks, from whole arrays."""
    rows = np.floor(vectors.astype(float) * 4096).astype(int).reshape(len(vectors), parts, -1)
    books = rows[:entries].transpose(1, 0, 2).copy()

    def assign():
        return np.stack([((rows[:, p, None] - books[p]) ** 2).sum(axis=2).argmin(axis=1) for p in range(parts)], axis=1)

    for _ in range(rounds):
        code = assign()
        for p in range(parts):
            for n in set(code[:, p]):
                books[p, n] = rows[code[:, p] == n, p].sum(axis=0) // (code[:, p] == n).sum()
    code = assign()
    return code, ((rows - books[np.arange(parts), code]) ** 2).sum(axis=(1, 2)), books


@pytest.mark.parametrize("owner_rows", [250_000, 50])
def test_codes_equal_plain_k_means(spark, monkeypatch, owner_rows):
    monkeypatch.setattr(vector_codes, "OWNER_ROWS", owner_rows)
    vectors = np.random.default_rng(4).normal(size=(600, 12)).astype(np.float32) / 3
    vectors[200:400] = vectors[7]  # one entry holds a third of all rows
    code, error, books = plain_codes(vectors, 4, 8, 5)
    labels = [None if n % 5 == 0 else n % 3 for n in range(600)]
    frame = spark.createDataFrame([(n, v.tolist(), labels[n], "") for n, v in enumerate(vectors)], VECTORS).repartition(5)
    found = compress_vectors(frame, parts=4, entries=8, rounds=5).collect()
    by_label = {label: sum(int(e) for e, own in zip(error, labels) if own == label) for label in set(labels)}
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    assert {tuple(r) for r in found} == {
        (n, bytes(code[n].tolist()).hex(), int(error[n]), by_label[labels[n]], digest) for n in range(600)}


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0], None, ""), (1, [1.0, 2.0], None, ""), (2, None, 1, ""), (3, [], 1, ""), (4, [None, 1.0], 1, ""),
            (5, [float("nan"), 1.0], 1, ""), (6, [float("inf"), 1.0], 1, ""), (7, [1.0], 1, ""), (None, [1e30, -1e30], 1, "")]
    found = compress_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r.vec_id or 0, r.error, r.label_error) for r in found) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert compress_vectors(spark.createDataFrame([], VECTORS)).count() == 0
