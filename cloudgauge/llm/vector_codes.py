"""Short codes for vectors: k-means on each part of the vectors, with members that stay in place."""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_path
from .common import saved
from .integer_vectors import integer_matrix, products, usable_vectors

# An entry with more members than this is shared by several owners.
OWNER_ROWS = 250_000

# A row is a part that has just come to an owner, or the sum of all parts that stay with one.
_MEMBERS = "arrived boolean, position int, entry int, salt int, members long, total array<long>"


def _parts(matrix: np.ndarray, parts: int) -> np.ndarray:
    """Cut each row into equal consecutive parts; zeros fill up the last one."""
    missing = -matrix.shape[1] % parts
    return np.pad(matrix, ((0, 0), (0, missing))).reshape(len(matrix), parts, -1)


def _nearest(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Index of the nearest entry to each row; the lower one if two are as near."""
    return ((entries ** 2).sum(axis=1) - 2 * products(rows, entries)).argmin(axis=1)


def _rows(arrived: bool, position: np.ndarray, entry: np.ndarray, salt: np.ndarray,
          members: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
    ends = np.arange(len(total) + 1, dtype=np.int32) * total.shape[1]
    return pa.RecordBatch.from_pydict({
        "arrived": np.full(len(total), arrived), "position": position.astype(np.int32),
        "entry": entry.astype(np.int32), "salt": salt.astype(np.int32), "members": members.astype(np.int64),
        "total": pa.ListArray.from_arrays(ends, total.ravel())})


def _first_members(books: np.ndarray, scale: int, salts: int):
    """Send every part of every vector to the owner of its nearest entry."""
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _parts(integer_matrix(batch["embedding"], scale), len(books))
            salt = np.arange(len(parts)) % salts
            for position, entries in enumerate(books):
                rows = parts[:, position]
                yield _rows(True, np.full(len(rows), position), _nearest(rows, entries), salt,
                            np.ones(len(rows)), rows)

    return place


def _next_members(history: list[np.ndarray], salts: int):
    """Reassign the members that came when ``history[0]`` was in use and have not left since.

    Whether a part has left follows from the codebooks since then, so owners never write down
    what stays. They return the parts that change entry, and the sum of those that do not.
    """
    def move(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, entries, width = history[0].shape
        members, total = np.zeros((positions, entries), np.int64), np.zeros(history[0].shape, np.int64)
        for batch in batches:
            place, own = (batch[name].to_numpy() for name in ("position", "entry"))
            rows = batch["total"].flatten().to_numpy().reshape(-1, width)
            for position in np.unique(place):
                at = np.flatnonzero(place == position)
                for books in history[1:-1]:
                    at = at[_nearest(rows[at], books[position]) == own[at]]
                now = _nearest(rows[at], history[-1][position])
                stays = now == own[at]
                np.add.at(total[position], now[stays], rows[at[stays]])
                members[position] += np.bincount(now[stays], minlength=entries)
                gone = at[~stays]
                if len(gone):
                    yield _rows(True, np.full(len(gone), position), now[~stays], np.arange(len(gone)) % salts,
                                np.ones(len(gone)), rows[gone])
        position, entry = np.nonzero(members)
        yield _rows(False, position, entry, np.zeros(len(position)), members[position, entry], total[position, entry])

    return move


def _updated(books: np.ndarray, members: DataFrame) -> np.ndarray:
    """Each entry becomes the floored mean of its parts; entries without any stay as they are."""
    sums = members.groupBy("position", "entry").agg(
        F.sum("members").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(books.shape[2]))).alias("total"))
    books = books.copy()
    for row in sums.collect():  # at most one row per entry
        books[row["position"], row["entry"]] = np.array(row["total"]) // row["n"]
    return books


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                  scale: int = 4096) -> np.ndarray:
    """Codebooks of ``vectors`` (``vec_id, embedding``, usable ones only) as part x entry x component.

    A codebook starts as its part of the vectors with the smallest ids. The parts of all vectors
    are then partitioned by position, nearest entry and a salt that splits entries with many
    members. In each round the owners of an entry update it from their members. Only parts
    whose nearest entry has changed move to another owner in the next shuffle; they are written
    to a table of their own, and what stays is neither shuffled nor written again.
    """
    spark = vectors.sparkSession
    start = (vectors.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
             .limit(entries).toArrow())
    if not start.num_rows:
        return np.zeros((parts, 0, 0), np.int64)
    first = _parts(integer_matrix(start["embedding"].combine_chunks(), scale), parts).transpose(1, 0, 2)
    salts = math.ceil(vectors.count() / OWNER_ROWS)
    folder = work_path(spark, "vector-codes", uuid.uuid4().hex)
    history = [first]
    moving = vectors.select("embedding").mapInArrow(_first_members(first, scale, salts), _MEMBERS)
    for done in range(rounds):
        moving.repartition("position", "entry", "salt").write.parquet(f"{folder}/{done}")
        history.append(_updated(history[-1], spark.read.parquet(f"{folder}/{done}")))
        moving = reduce(DataFrame.union, (
            spark.read.parquet(f"{folder}/{came}").where("arrived")
            .mapInArrow(_next_members(history[came:], salts), _MEMBERS) for came in range(done + 1)))
    return history[-1]


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = 4096) -> DataFrame:
    """A code for each row of ``vectors`` (``vec_id, embedding, label``): the nearest entry of every part.

    Components count as ``floor(scale * x)``, at most 2**24 on either side. Returns ``vec_id``,
    ``code`` (two hex digits a part), ``error`` (squared distance to the entries), ``label_error``
    (its sum over all rows with that label, nulls together; null beyond 64 bits) and ``codebooks_sha256``.

    Rows whose vector is null, empty, of another length than the most common one, or holds a null
    or non-finite component are left out. Rows may share an id; a null id is the largest.
    With fewer rows than ``entries`` there are as many entries as rows.
    """
    rows = usable_vectors(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label"))
    books = fit_codebooks(rows, parts, entries, rounds, scale)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _parts(integer_matrix(batch["embedding"], scale), parts)
            code = np.stack([_nearest(cut[:, p], books[p]) for p in range(parts)], axis=1)
            error = ((cut - books[np.arange(parts), code]) ** 2).sum(axis=(1, 2))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"], "label": batch["label"],
                "code": [bytes(row).hex() for row in code.astype(np.uint8)], "error": error})

    label = dict(rows.dtypes)["label"]
    coded = saved(rows.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
