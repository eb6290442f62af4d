"""Nearest vectors through several shifted Hilbert curves."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import saved

# A curve runs through this many projected dimensions of this many bits each.
DIMENSIONS, BITS = 4, 15

# Queries compared with one copy of a cell.
QUERY_BLOCK = 16384

# So many cells on a curve place a window well enough; more would only copy queries and results
# more often. Cells of larger tables grow instead, up to so many rows.
ENOUGH_CELLS, MOST_CELL_ROWS = 32, 32768

# Queries and rows of one matrix product.
SCORED_QUERIES, SCORED_ROWS = 128, 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of grid coordinates below ``2**bits``.

    Works from the coarsest bit down: each level reflects or swaps the axes of the finer ones,
    then the Gray code of all bits is undone.
    """
    axes = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            set_bit = (axis >> level) & 1 == 1
            swap = np.where(set_bit, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(set_bit, low, swap)
            axis ^= swap
    for n in range(1, len(axes)):
        axes[n] ^= axes[n - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flips
    key = np.zeros_like(flips)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis >> level & 1)
    return key


def _curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys on one curve: directions of unit vectors, projected, shifted and put on a grid."""
    random = np.random.default_rng([curve, vectors.shape[1]])
    axes = np.linalg.qr(random.normal(size=(vectors.shape[1], min(DIMENSIONS, vectors.shape[1]))))[0]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    # A projected direction has a spread of 1/sqrt(length); 4 of those to each side fill half the grid.
    place = np.clip(unit @ axes * math.sqrt(vectors.shape[1]) / 16 + 0.25, 0, 0.5) + 0.5 * random.random(axes.shape[1])
    return hilbert_keys((place * ((1 << BITS) - 1)).astype(np.int64), BITS)


def _matrix(vectors: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """The vectors of a column that holds each one's doubles as bytes."""
    return np.frombuffer(b"".join(vectors.to_pylist())).reshape(rows, -1)


def nearest_in_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, matrix: np.ndarray,
                    k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` rows of ``matrix`` with the largest inner products, ties to smaller ids.

    Yields the number of neighbours of each query of a block, and their ids and scores one after
    the other. A matrix product finds the candidates. Its last bits depend on where a row stands,
    so those are scored again by themselves, and equal vectors score the same.
    """
    # Rows sorted by vector, then id. Repeated rows are one neighbour.
    order = np.argsort(ids, kind="stable")
    same = np.unique(matrix[order].view(f"V{matrix.itemsize * matrix.shape[1]}").ravel(), return_inverse=True)[1]
    grouped = np.argsort(same, kind="stable")
    order, same = order[grouped], same[grouped]
    fresh = np.append(True, (np.diff(same) != 0) | (np.diff(ids[order]) != 0))
    order, same = order[fresh], same[fresh]
    # A query's own rows take no part, so that many more rows are needed to be sure of k others.
    needed = k + int(np.unique(ids[order], return_counts=True)[1].max())
    # Of equal vectors only those with the smallest ids can be among the nearest.
    sizes = np.bincount(same)
    kept = order[np.arange(len(same)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < needed]
    ids, matrix = ids[kept], matrix[kept]
    error = np.linalg.norm(matrix, axis=1).max() * 1e-13 * matrix.shape[1]
    for start in range(0, len(queries), SCORED_QUERIES):
        block, own = queries[start:start + SCORED_QUERIES], query_ids[start:start + SCORED_QUERIES]
        slack = np.linalg.norm(block, axis=1) * error
        least, found = np.full(len(block), -np.inf), []
        for first in range(0, len(ids), SCORED_ROWS):
            scores = block @ matrix[first:first + SCORED_ROWS].T
            # The best of so many separate groups of rows are so many rows: the last of them is a lower bound.
            groups = scores.shape[1] // 16
            if groups >= needed:
                best = scores[:, :groups * 16].reshape(len(block), 16, groups).max(axis=1)
                least = np.maximum(least, np.partition(best, -needed, axis=1)[:, -needed] - slack)
            query, row = np.nonzero(scores >= least[:, None])
            found.append((query, row + first))
        query, row = map(np.concatenate, zip(*found))
        other = ids[row] != own[query]
        query, row = query[other], row[other]
        exact = np.concatenate([(matrix[row[n:n + SCORED_ROWS]] * block[query[n:n + SCORED_ROWS]]).sum(axis=1)
                                for n in range(0, max(1, len(row)), SCORED_ROWS)])
        order = np.lexsort((ids[row], -exact, query))
        counts = np.bincount(query, minlength=len(block))
        order = order[np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) < k]
        yield np.minimum(counts, k), ids[row[order]], exact[order]


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, curves: int = 4,
                    window: float = 0.5, cell_rows: int = 4096) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (``vec_id, embedding``) to those that meet ``queries``.

    Nearness is the inner product in double precision; a row is no neighbour of itself. Rows
    are ordered along ``curves`` Hilbert curves through different random projections. Each
    ordering is range-partitioned into cells of about ``cell_rows`` rows, or larger ones in large
    tables; equal keys are told apart by id, so no cell outgrows that. A query is compared with the cells around its own
    that hold the share ``window`` of all rows; the best of all curves are merged.

    Vectors with structure need small windows. Vectors without any (every direction as
    likely) need about half of the rows on each of 4 curves for a recall over 0.9, the default.

    Null, zero and non-finite vectors take no part, nor do those of another length than the
    most common one. Returns ``query_id, rank`` (from 1), ``vec_id, score``, ties to the smaller
    id. Rows that share an id
    count as one neighbour, the nearest.
    """
    clean = (F.col("embedding").isNotNull() & (F.size("embedding") > 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where(clean & F.col("vec_id").isNotNull())
    usual = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("v") == usual["length"])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                matrix = batch["v"].flatten().to_numpy().reshape(len(batch), -1)
                packed = pa.array([row.tobytes() for row in matrix], pa.binary())
                for curve in range(curves):
                    yield pa.RecordBatch.from_pydict({
                        "curve": pa.array(np.full(len(batch), curve, np.int32)), "key": _curve_keys(matrix, curve),
                        "vec_id": batch["vec_id"], "v": packed, "asks": batch["asks"]})

    cells = max(1, min(round(usual["count"] / cell_rows), ENOUGH_CELLS), round(usual["count"] / MOST_CELL_ROWS))
    keyed = rows.mapInArrow(place, "curve int, key long, vec_id long, v binary, asks boolean")
    placed = saved(keyed.repartitionByRange(cells * curves, "curve", "key", "vec_id")
                   .withColumn("part", F.spark_partition_id()))
    by_curve = Window.partitionBy("curve")
    numbered = saved(placed.groupBy("curve", "part").count().select(
        "curve", "part", (F.row_number().over(by_curve.orderBy("part")) - 1).alias("cell"),
        F.count("*").over(by_curve).alias("cells")))
    placed = placed.join(F.broadcast(numbered), ["curve", "part"]).drop("part")  # one row per cell

    # A query starts from the first cell of its key, where the smallest of equal vectors are.
    asking = placed.where("asks").select("curve", "key", F.col("vec_id").alias("id"), "v")
    first = placed.groupBy("curve", "key").agg(F.min("cell").alias("cell"), F.first("cells").alias("cells"))
    span = F.least(F.ceil(F.col("cells") * window) + 1, F.col("cells"))
    start = F.greatest(F.lit(0), F.least(F.col("cell") - F.floor(span / 2), F.col("cells") - span))
    # So many queries meet each cell that they are dealt into blocks, each with its own copy of the cell.
    dealt = max(1, math.ceil(rows.where("asks").count() * window / QUERY_BLOCK))
    asked = (asking.join(first, ["curve", "key"])
             .withColumn("cell", F.explode(F.sequence(start.cast("int"), (start + span - 1).cast("int"))))
             .select("curve", "cell", F.pmod(F.xxhash64("id"), F.lit(dealt)).cast("int").alias("block"),
                     "id", "v"))
    offered = placed.select("curve", "cell", F.explode(F.array(*map(F.lit, range(dealt)))).alias("block"),
                            "vec_id", "v")

    def compare(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(offered):
            query_ids = asked["q_id"].to_numpy()
            found = list(nearest_in_cell(query_ids, _matrix(asked["q_v"], len(asked)), offered["vec_id"].to_numpy(),
                                         _matrix(offered["v"], len(offered)), k))
        if not found:
            return hits_schema.empty_table()
        counts, ids, scores = map(np.concatenate, zip(*found))
        ends = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
        return pa.Table.from_arrays([pa.array(query_ids), pa.ListArray.from_arrays(ends, pa.array(ids)),
                                     pa.ListArray.from_arrays(ends, pa.array(scores))], schema=hits_schema)

    hits_schema = pa.schema({"query_id": pa.int64(), "vec_ids": pa.list_(pa.int64()), "scores": pa.list_(pa.float64())})
    asked = asked.toDF(*(f"q_{name}" for name in asked.columns))
    best = (asked.groupBy("q_curve", "q_cell", "q_block").cogroup(offered.groupBy("curve", "cell", "block"))
            .applyInArrow(compare, "query_id long, vec_ids array<long>, scores array<double>"))
    # Merged as arrays: one query's best of every cell are few, but there are many queries.
    hits = F.transform(F.arrays_zip("vec_ids", "scores"),
                       lambda hit: F.struct((-hit["scores"]).alias("far"), hit["vec_ids"].alias("vec_id")))
    merged = best.groupBy("query_id").agg(F.array_sort(F.flatten(F.collect_list(hits))).alias("hits"))
    # Several curves find the same rows, which stand side by side once sorted.
    nearest = F.slice(F.filter("hits", lambda hit, n: (n == 0) | (hit != F.get("hits", n - 1))), 1, k)
    return merged.select("query_id", F.posexplode(nearest).alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))
