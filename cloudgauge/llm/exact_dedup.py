"""Exact duplicates by sorting the texts and comparing neighbours."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ROW, numbered, saved, utf8

# Splitters hold the start of a text and its hash, so their size does not follow the texts'.
SPLITTER_CHARS = 48

_RUNS = ("id long, text_sha256 string, keep_id long, size long, last boolean, "
         "edge boolean, part int")


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each run of equal texts in a sorted partition; rows leave when their run ends.

    Every row gets its run's size, last id and digest. The first and the last run of the
    partition may go on in a neighbouring partition and are marked ``edge``.
    """
    part = TaskContext.get().partitionId()
    text, digest, ids, first = None, "", [], True

    def close(edge: bool) -> dict[str, list]:
        n = len(ids)
        return {"id": ids, "text_sha256": [digest] * n, "keep_id": ids[-1:] * n, "size": [n] * n,
                "last": [False] * (n - 1) + [True], "edge": [edge] * n, "part": [part] * n}

    schema = pa.schema([("id", pa.int64()), ("text_sha256", pa.string()), ("keep_id", pa.int64()),
                        ("size", pa.int64()), ("last", pa.bool_()), ("edge", pa.bool_()),
                        ("part", pa.int32())])
    for batch in batches:
        if not len(batch):
            continue
        texts, batch_ids = batch["text"], batch["id"].to_pylist()
        data, at = utf8(texts)
        fresh = pc.not_equal(texts[1:], texts[:-1]).to_pylist()
        starts = [i + 1 for i, new in enumerate(fresh) if new]
        if text is None or texts[0].as_py() != text:
            starts.insert(0, 0)
        done: dict[str, list] = {name: [] for name in schema.names}
        begin = 0
        for start in starts:
            ids += batch_ids[begin:start]
            if ids:
                for name, values in close(first).items():
                    done[name] += values
                first = False
            ids, begin = [], start
            digest = hashlib.sha256(data[at[start]:at[start + 1]]).hexdigest()
        ids += batch_ids[begin:]
        text = texts[-1].as_py()
        yield pa.RecordBatch.from_pydict(done, schema)
    if ids:
        yield pa.RecordBatch.from_pydict(close(True), schema)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per document: its group of equal texts and whether it stays.

    Texts are equal when identical after ``normalise`` (by default: as they are); a null
    text counts as empty. Of each group the row with the largest id stays; of repeated rows
    with that id, one. A null id sorts below every other.

    Rows are range-partitioned by the start of the text, its hash and the id, and sorted by
    the whole text, so equal texts are neighbours and a group of any size spreads over many
    tasks. Neighbours are compared in full. A group that crosses a partition border is
    joined by its SHA-256 digest from at most two rows per partition.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``; other columns of ``docs``
    are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.col(id_column).cast("long").alias("id"),
                        (normalise(text) if normalise else text).alias("text"))
    order = [F.substring("text", 1, SPLITTER_CHARS), F.xxhash64("text")]
    runs = saved(keyed.repartitionByRange(*order, "id")
                 .sortWithinPartitions(*order, "text", "id").mapInArrow(_runs, _RUNS))
    groups = (runs.where("edge and last").groupBy("text_sha256")
              .agg(F.sum("size").alias("all_size"), F.max("keep_id").alias("all_keep"),
                   F.max("part").alias("last_part")))
    joined = runs.join(F.broadcast(groups), "text_sha256", "left")  # at most two rows per partition
    crosses = F.col("edge")
    return joined.select(
        F.col("id").alias("doc_id"),
        F.when(crosses, F.col("all_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(crosses, F.col("all_size")).otherwise(F.col("size")).alias("group_size"),
        (F.col("last") & (~crosses | (F.col("part") == F.col("last_part")))).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: of each group of equal texts one with the largest ``doc_id``.

    Ids may be null or repeated. Columns are unchanged, except that ``ROW`` is left out.
    """
    rows = numbered(docs)
    groups = exact_duplicates(rows, ROW).select(F.col("doc_id").alias(ROW), "keep_id")
    kept = (groups.join(rows.select(ROW, "doc_id"), ROW)
            .groupBy("keep_id").agg(F.max(F.struct("doc_id", ROW))[ROW].alias(ROW)))
    return rows.join(kept.select(ROW), ROW, "left_semi").drop(ROW)
