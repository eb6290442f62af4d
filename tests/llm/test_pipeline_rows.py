"""Pipeline stages over documents whose ids are null or repeated."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from cloudgauge.llm.mixing import mix_sources

DOCS = "doc_id long, source string, lang string, text string"
CLASHING = ("copy", "_file", "id", "key", "size")


def prose(seed: int) -> str:
    return " ".join(random.Random(seed).choices([f"{a}{b}" for a in "bdfgklmn" for b in ("arel", "ost", "une", "i")], k=40))


def test_null_and_repeated_ids(spark, tmp_path):
    # Made up for the test: digits and symbols stand for text of low quality.
    junk = ["#$% 0019 " * (20 + n % 9) + str(n) for n in range(120)]
    labelled = [(1000 + n, "a", "en", prose(n)) for n in range(120)] + [(2000 + n, "a", "en", t) for n, t in enumerate(junk)]
    odd = [(None, "a", "en", prose(500)), (None, "a", "en", prose(501)), (None, "a", "en", junk[3] + "0"),
           (7, "a", "en", prose(502)), (7, "a", "en", prose(502)), (7, "a", "en", prose(503)), (7, "a", "en", junk[4] + "0")]
    spark.createDataFrame([(i, int(i < 2000)) for i, *_ in labelled], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame(labelled + odd, DOCS).repartition(3).write.parquet(f"{tmp_path}/0")
    expected = [t for *_, t in labelled[:120]] + [prose(n) for n in (500, 501, 502, 502, 503)]
    stages = (corpus_pipeline.good_documents, corpus_pipeline.without_copies, corpus_pipeline.without_near_copies)
    for n, stage in enumerate(stages):
        docs = stage(spark, spark.read.parquet(f"{tmp_path}/{n}"), str(tmp_path))
        assert docs.columns == ["doc_id", "source", "lang", "text"]
        docs.write.parquet(f"{tmp_path}/{n + 1}")
        found = Counter(r.text for r in spark.read.parquet(f"{tmp_path}/{n + 1}").collect())
        assert found == Counter(expected if n == 0 else set(expected))

    docs = spark.read.parquet(f"{tmp_path}/1")
    copies = mix_sources(docs).agg({"copies": "sum"}).first()[0]
    mixed = corpus_pipeline.mixed_documents(spark, docs, str(tmp_path))
    assert mixed.count() == copies
    assert corpus_pipeline.encoded_documents(spark, mixed, str(tmp_path)).count() == copies


def test_columns_that_stages_use_themselves_survive(spark, tmp_path):
    rows = [(n, "a", "en", prose(n % 30), *(f"{name}{n}" for name in CLASHING)) for n in range(40)]
    docs = spark.createDataFrame(rows, DOCS + "".join(f", {name} string" for name in CLASHING))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/docs")
    for source in (docs, spark.read.parquet(f"{tmp_path}/docs")):  # in memory, and read from files
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, source, str(tmp_path))
            assert found.columns == docs.columns
            assert {tuple(r) for r in found.collect()} <= set(rows)
        assert corpus_pipeline.encoded_documents(spark, source, str(tmp_path)).count() == 40


def test_stages_over_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
