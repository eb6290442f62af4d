"""From raw documents to encoded training data, in stages that are each written out.

    python corpus_pipeline.py DATA_FOLDER

A stage takes the documents that its predecessor kept, as read from Parquet files. All but the
last return the columns of ``documents``. Rows are told apart by their place in the files, so
ids may be null or repeated.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudgauge.llm.common import ROW, placed
from cloudgauge.llm.exact_dedup import drop_exact_duplicates
from cloudgauge.llm.mixing import mix_sources
from cloudgauge.llm.near_dedup import drop_near_duplicates
from cloudgauge.llm.quality import drop_low_quality
from cloudgauge.llm.queries import PIECE_BPE, tokenizer_path
from cloudgauge.llm.sentencepiece_codec import encode_texts
from cloudgauge.session import build_session, work_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(placed(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(placed(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(placed(docs))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources have their weights in the mix."""
    rows = placed(docs)
    copies = mix_sources(rows).where("copies > 0").select(ROW, F.explode(F.sequence(F.lit(1), "copies"))).select(ROW)
    return rows.join(copies, ROW).select(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document of the mix."""
    return encode_texts(docs, tokenizer_path(PIECE_BPE))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed_documents),
    ("sentencepiece encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each is written as Parquet and read again."""
    folder = work_path(spark, "corpus-pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).show()
