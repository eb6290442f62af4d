"""Vector search against brute force; the quality classifier on held-out documents; the pipeline."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cloudgauge.llm.quality import GROUPS, TEXT_FEATURES, co_train, fit, score_quality
from cloudgauge.llm.vector_search import hilbert_keys, nearest_in_cell, nearest_vectors

VECTORS = "vec_id long, embedding array<float>, curve string"


def test_hilbert_curve_steps_to_neighbours():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
        keys = hilbert_keys(grid, bits)
        assert sorted(keys) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("length", [1, 1e-8])
def test_recall_and_scores_without_structure(spark, length):
    vectors = (np.random.default_rng(2).normal(size=(2000, 32)) * length).astype(np.float32)
    rows = [(n, v.tolist(), "") for n, v in enumerate(vectors)]
    found = nearest_vectors(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0, cell_rows=100).collect()
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    np.fill_diagonal(exact, -np.inf)
    for row in found:
        assert row.score == pytest.approx(exact[row.query_id, row.vec_id], abs=1e-12 * length ** 2)
        hits += row.vec_id in np.argsort(-exact[row.query_id])[:20]
    assert len(found) == 100 * 20 and hits / len(found) > 0.9


def test_equal_and_odd_vectors(spark):
    rows = [(n, [1.0, 2.0], "") for n in range(300)] + [
        (300, None, ""), (301, [0.0, 0.0], ""), (302, [float("nan"), 1.0], ""), (303, [None, 1.0], ""), (304, [1.0], "")]
    found = nearest_vectors(spark.createDataFrame(rows, VECTORS), F.col("vec_id").isin(0, 250, 301), k=5, cell_rows=20)
    hits = {(r.query_id, r["rank"]): r.vec_id for r in found.collect()}
    assert hits == {**{(0, n): n for n in range(1, 6)}, **{(250, n): n - 1 for n in range(1, 6)}}
    assert nearest_vectors(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_cell_against_brute_force_with_many_copies():
    """Half of the rows are one vector, whose copies tie; a row given twice is one neighbour."""
    rng = np.random.default_rng(5)
    matrix, ids = rng.normal(size=(9000, 8)), rng.permutation(9000)
    matrix[::2] = matrix[0]
    blocks = nearest_in_cell(ids[:300], matrix[:300], np.tile(ids, 2), np.tile(matrix, (2, 1)), 20)  # all rows twice
    counts, found, scores = (np.concatenate(parts) for parts in zip(*blocks))
    assert (counts == 20).all()
    for n in range(300):
        exact = (matrix * matrix[n]).sum(axis=1)
        exact[n] = -np.inf
        best = np.lexsort((ids, -exact))[:20]
        assert found[20 * n:20 * n + 20].tolist() == ids[best].tolist()
        assert scores[20 * n:20 * n + 20].tolist() == exact[best].tolist()


def test_rows_found_on_every_curve_count_once(spark):
    """With many small cells each query has hundreds of hits to merge, most of them several times."""
    vectors = np.random.default_rng(6).normal(size=(1500, 16))
    rows = spark.createDataFrame([(n, v.tolist(), "") for n, v in enumerate(vectors)], VECTORS)
    found = nearest_vectors(rows, F.col("vec_id") < 20, window=1.0, cell_rows=40).collect()
    hits = {(r.query_id, r["rank"]): r.vec_id for r in found}
    exact = vectors.astype(np.float32).astype(float)
    exact = exact[:20] @ exact.T
    exact[np.arange(20), np.arange(20)] = -np.inf
    assert hits == {(q, n + 1): v for q in range(20) for n, v in enumerate(np.argsort(-exact[q])[:20])}


def test_classifier_on_labels_it_never_saw(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    seen = F.col("doc_id") % 2 == 0
    scored = score_quality(docs, labels.where(seen)).join(labels.where(~seen), "doc_id")
    shares = {r[0]: r[1] for r in scored.groupBy(labels.quality).agg(F.avg(F.col("kept").cast("int"))).collect()}
    assert shares[1] > 0.995 and shares[0] < 0.05


def test_views_learn_from_all_unlabelled_rows(spark):
    """More rows than are ever labelled, against a fit with all of them in memory."""
    rng = np.random.default_rng(3)
    good = rng.random(30_000) < 0.6
    rows = pd.DataFrame({name: rng.normal(good * (n % 3), 1) for n, name in enumerate(TEXT_FEATURES)})
    rows["source_group"], rows["lang_group"] = np.where(rng.random(30_000) < 0.97, good * 3, 5), rng.integers(0, 4, 30_000)
    labelled, pool = rows[:500].assign(good=good[:500].astype(int)), rows[500:]
    model = co_train(labelled, spark.createDataFrame(pool), rounds=2)

    train = labelled[np.arange(500) % 5 != 4]
    y = train["good"].to_numpy(float)

    def text(part):
        x = (part[list(TEXT_FEATURES)].to_numpy() - model.centre) / model.scale
        return np.column_stack([x, x * x])

    def page(part):
        return np.column_stack([np.eye(GROUPS)[part["source_group"]], np.eye(GROUPS)[part["lang_group"]]])

    for view, other, found in ((text, page, model.text), (page, text, model.page)):
        w = fit(other(train), y)
        odds = other(pool) @ w[:-1] + w[-1]
        sure = np.abs(odds) >= np.log(19)
        assert sure.sum() > 20_000
        weights = np.append(np.ones(len(y)), np.full(sure.sum(), len(y) / sure.sum()))
        plain = fit(np.vstack([view(train), view(pool[sure])]), np.append(y, odds[sure] > 0), weights)
        assert np.allclose(found, plain, atol=1e-3)


def test_classifier_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "a", "en"), (2, "", "a", "en")],
                                 "doc_id long, text string, source string, lang string")
    for labels in ([], [(1, 1)], [(1, None)]):
        found = score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
        assert [(r.quality, r.kept) for r in found] == [(None, True)] * 3


def test_pipeline_stages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and docs.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == docs.count()
