"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import ROW, running_total, saved

SPACES = " \t\n\v\f\r"
SOURCE_WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for a null text."""
    parts = F.size(F.split(text, r"[\x20\x09-\x0D]+"))
    # White space at either end leaves an empty part there, and an empty text is one.
    empty = [F.instr(F.lit(SPACES), F.substring(text, at, 1)) > 0 for at in (1, -1)]
    return F.coalesce(parts - empty[0].cast("int") - F.when(text == "", 0).otherwise(empty[1].cast("int")),
                      F.lit(0)).cast("long")


def prose_weight(text: Column, words: Column) -> Column:
    """Quality weight from 0.25 to 1: how near the mean length of words is to 6 characters.

    Prose stays close to 1; word lists, tables, runs of symbols and joined-up text fall off.
    """
    length = (F.length(text) + 1) / F.greatest(words, F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.25), F.least(length / 7, 7 / length)), F.lit(0.25))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   share: float = 1.5, epochs: float = 2.0) -> DataFrame:
    """Words to take from each source of ``sources`` (``source, source_size``).

    Sources in code point order, null last, weigh ``weights`` in turn and share ``share``
    times all words. A target stops at ``epochs`` times its source; what is left over is
    shared again by weight. The result is ``min(epochs * size, level * weight)`` for one
    common level, found from the sources in order of their cap per weight: adding a source
    that reaches its cap raises the level, adding any other lowers it, so the level is the
    highest one. Adds ``target`` and ``source_start`` (words of all earlier sources); one
    row per source passes through a single task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.get(F.lit(list(weights)), (F.row_number().over(by_name) - 1) % len(weights))
    earlier = by_name.rowsBetween(Window.unboundedPreceding, -1)
    weighed = sources.select(
        "source", "source_size", turn.cast("double").alias("weight"),
        (F.col("source_size") * epochs).alias("cap"),
        F.coalesce(F.sum("source_size").over(earlier), F.lit(0)).alias("source_start"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * share
            - F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return (weighed.withColumn("_level", left / open_weight)
            .withColumn("_level", F.max("_level").over(everything))
            .select("source", "source_size", "source_start",
                    F.least("cap", F.col("_level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = 1.5,
                epochs: float = 2.0, quality: Column | None = None, seed: int = 42) -> DataFrame:
    """How many words the mix takes from each document of ``docs`` (``doc_id, source, text``).

    Each source is taken whole as many times as its target allows. The rest of the target
    is filled with whole documents in the order of Efraimidis-Spirakis keys: an exponential
    variate, made from the seed and the document's id, divided by its ``quality`` weight
    (default: ``prose_weight``). The document on the limit counts if that brings the total
    closer, so a source misses its target by half a document at most. Nobody is taken more
    often than ``epochs`` rounded up.

    Returns ``doc_id, source, size, source_size, target, taken, copies``, one row per
    document. Null texts have size 0 and take nothing; null sources form one source.
    Repeated rows count each. Reruns give the same rows. A column ``ROW`` of ``docs`` is
    returned too.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) * 2.0 ** -53
    size = word_count(F.col("text"))
    weight = prose_weight(F.col("text"), size) if quality is None else quality
    row = [ROW] if ROW in docs.columns else []
    sized = saved(docs.select("doc_id", *row, "source", size.alias("size"), (-F.log(draw) / weight).alias("key")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, epochs).withColumnRenamed("source", "_source")
    placed = running_total(sized, [F.col("source").asc_nulls_last(), F.col("key"), F.col("doc_id"), *map(F.col, row)],
                           "size", "before")
    mixed = placed.join(sources, F.col("source").eqNullSafe(F.col("_source")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - whole * F.col("source_size")
    fits = F.col("before") - F.col("source_start") + F.col("size") / 2 <= rest
    copies = (whole + F.when(fits & (F.col("size") > 0), 1).otherwise(0)).cast("long")
    return mixed.select("doc_id", *row, "source", "size", "source_size", "target",
                        (copies * F.col("size")).alias("taken"), copies.alias("copies"))
