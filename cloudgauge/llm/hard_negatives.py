"""Hard negatives: vectors of another label that score just below an anchor's nearest of its own.

Vectors are kept by component. A scan reads the components in which the anchor is largest first.
What the others can still add or take away bounds each row's score, and rows that can no
longer matter are dropped before their other components are read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import saved
from .integer_vectors import integer_matrix, usable_vectors

# Rows in a block of columns, blocks in a group, anchors that meet one copy of a group, and
# components read between two looks at the bounds.
BLOCK_ROWS, GROUP_BLOCKS, ANCHOR_ROWS, STEP = 8192, 64, 4096, 8

_PARTS = ("ids", "labels", "columns", "low", "high")


class Block:
    """Rows whose vectors are stored component by component."""

    def __init__(self, ids: bytes, labels: bytes, columns: bytes, low: bytes, high: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.low, self.high = np.frombuffer(low, np.int64), np.frombuffer(high, np.int64)
        self.columns = np.frombuffer(columns, np.int32).reshape(len(self.low), len(self.ids))

    def scan(self, anchor: np.ndarray, at: np.ndarray, least: int, most: int,
             k: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows among ``at`` whose inner product with ``anchor`` is from ``least`` to ``most``.

        With ``k``, rows that score below ``k`` others are left out. Returns ids and scores.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        # The least and the most that the components from each place in the order on can add.
        rest = np.pad(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1)))
        score = np.zeros(len(at), np.int64)
        for first in range(0, len(order), STEP):
            for component in order[first:first + STEP]:
                score += anchor[component] * self.columns[component].take(at)
            lowest, highest = rest[:, min(first + STEP, len(order))]
            if k is not None and len(at) > k:
                least = max(least, np.partition(score, -k)[-k] + lowest)
            alive = (score + highest >= least) & (score + lowest <= most)
            at, score = at[alive], score[alive]
        return self.ids[at], score


def _packed(scale: int):
    """Turn the rows of each partition into one block."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if len(batch)]
        if batches:
            rows = pa.Table.from_batches(batches).combine_chunks()
            columns = integer_matrix(rows["embedding"].combine_chunks(), scale).T
            parts = (rows["vec_id"].to_numpy(), rows["label"].to_numpy(), columns.astype(np.int32),
                     columns.min(axis=1), columns.max(axis=1))
            yield pa.RecordBatch.from_pydict(
                {name: pa.array([part.tobytes()], pa.binary()) for name, part in zip(_PARTS, parts)})

    return pack


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The ``k`` highest scores with their ids, highest first, ties to the smaller id."""
    at = np.lexsort((ids, -scores))[:k]
    return list(zip(ids[at].tolist(), scores[at].tolist()))


def _positives(anchor: np.ndarray, row: dict, blocks: list[Block], k: int) -> Iterator[tuple[int, int, int]]:
    """The ``k`` nearest other rows of the anchor's own label."""
    ids, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), -1 << 62
    for block in blocks:
        own = np.flatnonzero((block.labels == row["label"]) & (block.ids != row["vec_id"]))
        found = block.scan(anchor, own, least, 1 << 62, k)
        ids, scores = np.append(ids, found[0]), np.append(scores, found[1])
        if len(scores) >= k:
            least = np.partition(scores, -k)[-k]
    return ((0, *hit) for hit in _best(ids, scores, k))


def _negatives(low: int, high: int):
    """The ``k`` nearest rows of other labels from ``low`` to ``high`` percent of each positive's score."""
    def search(anchor: np.ndarray, row: dict, blocks: list[Block], k: int) -> Iterator[tuple[int, int, int]]:
        windows = {p["score"]: (-(-low * p["score"] // 100), high * p["score"] // 100) for p in row["positives"]}
        windows = {score: window for score, window in windows.items() if window[0] <= window[1]}
        if not windows:
            return
        least, most = min(w[0] for w in windows.values()), max(w[1] for w in windows.values())
        found = [block.scan(anchor, np.flatnonzero(block.labels != row["label"]), least, most) for block in blocks]
        ids, scores = (np.concatenate(part) for part in zip(*found))
        for positive, (least, most) in windows.items():
            inside = (scores >= least) & (scores <= most)
            for hit in _best(ids[inside], scores[inside], k):
                yield positive, *hit

    return search


def _searched(anchors: DataFrame, blocks: DataFrame, search: Callable, k: int, scale: int) -> DataFrame:
    """The ``k`` best hits of ``search`` for each anchor (``key``) and positive score (``of``).

    Every batch of anchors meets every group of blocks in one task, which returns its best few.
    """
    batches = max(1, math.ceil(anchors.count() / ANCHOR_ROWS))
    cores = anchors.sparkSession.sparkContext.defaultParallelism
    count = blocks.count()
    groups = max(1, math.ceil(count / GROUP_BLOCKS), min(count, 2 * cores))

    def meet(asked: pa.Table, offered: pa.Table) -> pa.Table:
        packed = [Block(*(value.as_py() for value in row)) for row in zip(*(offered[name] for name in _PARTS))]
        vectors = integer_matrix(asked["embedding"].combine_chunks(), scale) if len(asked) and packed else []
        rows = asked.drop_columns("embedding").to_pylist()
        hits = [(row["key"], *hit) for vector, row in zip(vectors, rows) for hit in search(vector, row, packed, k)]
        columns = zip(*hits) if hits else [[]] * 4
        return pa.table([pa.array(column, pa.int64()) for column in columns], ["key", "of", "vec_id", "score"])

    asked = (anchors.withColumn("batch", F.pmod(F.xxhash64("key"), F.lit(batches)).cast("int"))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    offered = (blocks.withColumn("group", F.pmod("number", F.lit(groups)).cast("int"))
               .withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1)))))
    hits = (asked.groupBy("batch", "group").cogroup(offered.groupBy("batch", "group"))
            .applyInArrow(meet, "key long, of long, vec_id long, score long"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id")))
    return hits.groupBy("key", "of").agg(F.transform(
        F.slice(ranked, 1, k), lambda hit: F.struct(hit["vec_id"].alias("vec_id"), (-hit["down"]).alias("score"))).alias("hits"))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   window: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (``vec_id, embedding, label``) that meet ``anchors``.

    A row's score is its inner product with the anchor, where components count as
    ``floor(scale * x)``, at most 2**24 on either side. Higher scores come first, ties by the
    smaller id. For each of the ``positives`` first other rows of the anchor's label, the result
    holds the ``negatives`` first rows of other labels that score between the two percentages
    of the positive's score (none if that is negative).

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``. Rows without an id, a label or a usable vector take no part: a vector that is
    null, empty, of another length than the most common one, or holds a null or non-finite
    component. Repeated rows count each, but a row with the anchor's id is never its positive.
    """
    rows = usable_vectors(vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding",
        F.coalesce(anchors, F.lit(False)).alias("asks")).where("vec_id is not null and label is not null"))
    blocks = saved(rows.select("vec_id", "label", "embedding").repartition(max(1, math.ceil(rows.count() / BLOCK_ROWS)))
                   .mapInArrow(_packed(scale), ", ".join(f"{name} binary" for name in _PARTS))
                   .withColumn("number", F.monotonically_increasing_id()))
    asking = saved(rows.where("asks").select(F.monotonically_increasing_id().alias("key"), "vec_id", "label", "embedding"))
    found = _searched(asking, blocks, _positives, positives, scale).select("key", F.col("hits").alias("positives"))
    asking = saved(asking.join(found, "key"))
    found = _searched(asking, blocks, _negatives(*window), negatives, scale)
    return (asking.select("key", F.col("vec_id").alias("anchor_id"), F.explode("positives").alias("p"))
            .join(found, (F.col("p.score") == F.col("of")) & (asking["key"] == found["key"]))
            .select("anchor_id", "p", F.posexplode("hits").alias("at", "n"))
            .select("anchor_id", F.col("p.vec_id").alias("positive_id"), (F.col("at") + 1).alias("rank"),
                    F.col("n.vec_id").alias("negative_id"), F.col("p.score").alias("positive_score"),
                    F.col("n.score").alias("negative_score")))
