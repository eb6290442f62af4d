"""Shared row-level transforms: soft-delete filters, text defaults, one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def live_int(df: DataFrame, column: str = "deleted") -> DataFrame:
    """Rows whose integer soft-delete marker is 0 (NULL is not live)."""
    return df.filter(F.col(column) == 0)


def live_flag(df: DataFrame, column: str = "deleted") -> DataFrame:
    """Rows whose boolean soft-delete flag is false (NULL is not live)."""
    return df.filter(F.col(column) == F.lit(False))


def live_text(df: DataFrame, column: str = "deleted") -> DataFrame:
    """Rows whose text soft-delete marker is 'False' (compared ignoring case)."""
    return df.filter(F.lower(F.col(column)) == "false")


def live_not_deleted_at(df: DataFrame, column: str = "deleted_at") -> DataFrame:
    """Rows without a deletion time."""
    return df.filter(F.col(column).isNull())


def text(c: str | Column) -> Column:
    """Text column with NULL as empty text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def bool_text(c: str | Column) -> Column:
    """'true' or 'false'; NULL reads as false."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.coalesce(col, F.lit(False)), F.lit("true")).otherwise(F.lit("false"))


def int_text(c: str | Column) -> Column:
    """Decimal text of an integer; NULL reads as 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0)).cast("bigint").cast("string")


def digest(*columns: str) -> tuple[Column, Column]:
    """16 bytes, as two numbers, that tell the values of ``columns`` apart and shuffle cheaper than long text."""
    # NULLs do not enter a hash, so their places do.
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in columns))
    return F.xxhash64(*columns, nulls), F.xxhash64(nulls, *reversed(columns))


def latest_per_key(df: DataFrame, keys: list[str], order: str, value_cols: list[str],
                   largest: bool = True) -> DataFrame:
    """One row per key: the values of the row with the largest (or smallest) ``order``.

    Uses ``max_by``/``min_by`` so the choice is an ordinary partial aggregate, with
    no window sort of a whole key group in one task.
    """
    pick = F.max_by if largest else F.min_by
    aggs = [pick(F.col(c), F.col(order)).alias(c) for c in value_cols]
    aggs.append((F.max if largest else F.min)(order).alias(order))
    return df.groupBy(*keys).agg(*aggs)
