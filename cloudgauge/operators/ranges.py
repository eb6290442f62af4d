"""Address ranges: what is left of them once single addresses are taken.

Addresses are 33 hex digits, one more than an IPv6 address has, so that the place after the very
last address can be written too. Text order is numeric order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .prefixes import furthest_before

_DIGITS = "0123456789abcdef"


def _step(hex_: Column, onto: str, down: str) -> Column:
    """The neighbour of an address: trailing ``onto`` digits turn over, the digit before them moves by one."""
    kept = F.rtrim(hex_, F.lit(onto))
    moves = (_DIGITS[1:], _DIGITS[:-1]) if onto == "0" else (_DIGITS[:-1], _DIGITS[1:])
    head = F.substring(kept, F.lit(1), F.length(kept) - 1)
    return F.rpad(F.concat(head, F.translate(F.right(kept, F.lit(1)), *moves)), 33, down)


def after(hex_: Column) -> Column:
    """The address after ``hex_``."""
    return _step(hex_, "f", "0")


def before(hex_: Column) -> Column:
    """The address before ``hex_``."""
    return _step(hex_, "0", "f")


def running_totals(df: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """Replace each of ``values`` by its sum over this row and those of the same ``keys`` before it in ``order``.

    Rows are sorted across partitions, so a key may hold most of them. One row per partition and
    key carries the sums into later partitions.
    """
    checkpoint_dir(df.sparkSession)
    placed = df.repartitionByRange(*keys, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_part", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("_part", *keys).agg(*(F.sum(v).alias(v) for v in values)).select(
        "_part", *keys, *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values))
    sums = {v: F.sum(v).over(inside) + F.col(f"_{v}") for v in values}
    return placed.join(carried, ["_part", *keys]).select(
        *(sums[c].alias(c) if c in sums else F.col(c) for c in df.columns))


def free_ranges(offered: DataFrame, taken: DataFrame, keys: list[str]) -> DataFrame:
    """Longest runs of offered addresses of which none is taken: ``keys, first, last``.

    ``offered`` has ``keys, first, last``, where ranges may overlap; ``taken`` has ``keys, address``
    and may repeat addresses or name some that are not offered. A range or address changes what
    holds at two places. Only these places are sorted, so the size of a range does not matter.
    """
    def places(df: DataFrame, first: str, last: str, offers: int) -> DataFrame:
        turns = F.array(*(F.struct(at.alias("at"), F.lit(sign * offers).alias("offers"), F.lit(sign * (1 - offers)).alias("takes"))
                          for at, sign in ((F.col(first), 1), (after(F.col(last)), -1))))
        return df.select(*keys, F.inline(turns))

    changes = (places(offered, "first", "last", 1).union(places(taken, "address", "address", 0))
               .groupBy(*keys, "at").agg(F.sum("offers").alias("offers"), F.sum("takes").alias("takes"))
               .where("offers <> 0 or takes <> 0"))
    held = running_totals(changes.select("*", F.col("offers").alias("offered"), F.col("takes").alias("taken")),
                          keys, "at", ["offered", "taken"])
    is_free = (F.col("offered") > 0) & (F.col("taken") == 0)
    was_free = (F.col("offered") > F.col("offers")) & (F.col("taken") == F.col("takes"))
    borders = held.where(is_free != was_free).select(*keys, "at", F.when(is_free, F.col("at")).alias("opened"))
    return (furthest_before(borders, keys, ["at"], "opened", "first").where("opened is null")
            .select(*keys, "first", before(F.col("at")).alias("last")))
