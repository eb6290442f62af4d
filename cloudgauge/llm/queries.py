"""The corpus operators over the tables of a data folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from .exact_dedup import exact_duplicates
from .licences import find_licences
from .mixing import mix_sources
from .near_dedup import near_duplicates
from .quality import score_quality
from .repeated_text import remove_repeated_text
from .secret_scan import find_secrets
from .sentencepiece_codec import decode_ids, encode_texts
from .surrogates import replace_personal_data
from .token_files import token_index, write_tokens
from .vector_codes import compress_vectors
from .vector_search import nearest_vectors

# Tokenizer files in the folder that TOKENIZER_DIR names.
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

# Session setting with the secret that personal data is replaced under.
SURROGATE_KEY = "spark.cloudgauge.surrogateKey"


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one, by inner product."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix of all sources takes from each document."""
    return mix_sources(_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token file, and read back where each lies and its checksum."""
    path = work_path(spark, "token-files", uuid.uuid4().hex)
    write_tokens(_table(spark, folder, "documents"), path, tokenizer_path(BYTE_BPE), end_id=2)
    return token_index(spark.read.parquet(path))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return find_secrets(_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, learnt from the labelled ones."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the digest of the text they decode to."""
    model = tokenizer_path(PIECE_BPE)
    decoded = decode_ids(encode_texts(_table(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids",
                          F.sha2("text", 256).alias("decoded_sha256"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that documents consist of or hold."""
    return find_licences(_table(spark, folder, "documents"))


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    Without a secret in the session, each run draws one of its own and forgets it.
    """
    key = spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)
    return replace_personal_data(_table(spark, folder, "documents"), key)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector as eight 4-bit codes, with the error they leave."""
    return compress_vectors(_table(spark, folder, "embeddings"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document an earlier one already holds, and a digest of the rest."""
    rest = remove_repeated_text(_table(spark, folder, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
