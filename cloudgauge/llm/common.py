"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

# Text handed to one round of array work inside a task; a longer single text forms its own block.
BLOCK_BYTES = 4 << 20


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the cluster's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


# Column with a number of its own for each row, by which decisions about rows are joined.
ROW = "__cloudgauge_row"


def placed(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` with their place in the Parquet files they are read from as ``ROW``.

    Ids may be null or repeated; places are neither, and are the same in every scan. Only the
    names of the files come to the driver. Rows that do not come straight from files are
    numbered and saved instead.
    """
    path, index = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    try:
        found = docs.select("*", path.alias(f"{ROW}_file"), index.alias(f"{ROW}_index"))
    except AnalysisException:
        return numbered(docs)
    names = sorted(r[0] for r in docs.select(path).distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(names)), f"{ROW}_number long, {ROW}_file string")
    return (found.join(F.broadcast(files), f"{ROW}_file")  # one row per file
            .withColumn(ROW, F.shiftleft(f"{ROW}_number", 40) + F.col(f"{ROW}_index"))
            .select(*docs.columns, ROW))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``ROW``; without that column, rows are numbered and saved."""
    return docs if ROW in docs.columns else saved(docs.withColumn(ROW, F.monotonically_increasing_id()))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the byte position where each row starts.

    Null rows are empty. There is one more position than rows, the end of the last row.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose ``column`` holds about ``limit`` bytes."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(batch):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that come before each row in ``order``.

    Rows are range-partitioned by ``order``, so one large group spreads over many tasks.
    Only one total per partition passes through a single task. Rows that tie in ``order``
    are counted one after the other; make ``order`` unique for results that repeat.
    """
    placed = saved(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    parts = placed.groupBy("_part").agg(F.sum(value).alias("_total"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(F.broadcast(parts), "_part")  # one row per partition
            .withColumn(name, F.col("_earlier") + F.col("_inside"))
            .drop("_part", "_inside", "_earlier"))
