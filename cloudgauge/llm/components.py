"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved


# Links that one task handles. Shuffles of fewer rows than that need no more tasks.
TASK_LINKS = 1 << 20


def _to_smallest(links: DataFrame, keep_larger: bool, tasks: int) -> DataFrame:
    """Link neighbours of each node to the smallest of them instead (one star per node)."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    near = links.join(smallest, "a")
    if keep_larger:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").coalesce(tasks).distinct().coalesce(tasks)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a, b``: long) with the smallest node it is joined to.

    Alternates between linking larger and smaller neighbours to the smallest one until
    nothing changes, which takes about log(n) rounds. Nodes are aggregated before each
    join, so a node with many links is no bottleneck. Returns ``node, component``.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    state, count = None, links.count()
    while True:
        tasks = 1 + count // TASK_LINKS
        links = links.coalesce(tasks)
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, keep_larger=True, tasks=tasks)
        links = saved(_to_smallest(larger, keep_larger=False, tasks=tasks))
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state, count = found, found[0]
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
