"""Roll values up a parent-pointer hierarchy.

Every node's ancestor path is found by pointer doubling: each round joins the
frontier table with itself on ``top = node``, appending the other node's path, so a
chain of depth ``D`` resolves in ``log2(D)`` rounds. Each round cuts the plan's
lineage with ``checkpoint()`` into the cluster's checkpoint folder, so a lost
executor recomputes at most one round. Totals are then one explode of the ancestor
paths and one partial aggregate: no node's subtree is ever gathered in one task.

Cycles end the walk: a node whose walk meets itself is on a cycle; a node whose walk
meets an already visited node hangs below one. Neither reaches a root, so both have
no depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def ancestor_paths(edges: DataFrame) -> DataFrame:
    """Rows ``(node, path, rooted, on_cycle)`` for every node of ``edges(node, parent)``.

    ``parent`` is NULL for a root. ``path`` lists the distinct ancestors, nearest
    first. ``rooted`` is true when the walk ends at a root.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    state = edges.select(
        "node",
        F.when(F.col("parent").isNull(), F.array().cast("array<string>"))
        .otherwise(F.array(F.col("parent"))).alias("path"),
        F.col("parent").alias("top"),
        F.lit(False).alias("looped"))
    state = state.checkpoint()
    while True:
        open_rows = state.filter(F.col("top").isNotNull() & ~F.col("looped"))
        if open_rows.isEmpty():
            break
        other = state.select(F.col("node").alias("o_node"), F.col("path").alias("o_path"),
                             F.col("top").alias("o_top"), F.col("looped").alias("o_looped"))
        j = state.join(other, (state["top"] == other["o_node"]) & ~state["looped"], "left")
        # Append the other node's path; stop at the first repeat (a cycle).
        merged = F.concat(F.col("path"), F.coalesce("o_path", F.array().cast("array<string>")))
        repeats = (F.size(F.array_distinct(merged)) < F.size(merged)) | \
            F.array_contains(merged, F.col("node"))
        advancing = F.col("top").isNotNull() & ~F.col("looped") & F.col("o_node").isNotNull()
        state = j.select(
            "node",
            F.when(advancing, F.array_distinct(merged)).otherwise(F.col("path")).alias("path"),
            F.when(advancing, F.when(repeats, F.lit(None)).otherwise(F.col("o_top")))
            .otherwise(F.when(F.col("o_node").isNull() & F.col("top").isNotNull() & ~F.col("looped"),
                              F.lit(None)).otherwise(F.col("top"))).alias("top"),
            (F.col("looped") | (advancing & (repeats | F.coalesce("o_looped", F.lit(False)))))
            .alias("looped"),
        ).checkpoint()
    return state.select(
        "node", F.array_remove(F.col("path"), F.col("node")).alias("path"),
        (~F.col("looped")).alias("rooted"),
        F.array_contains(F.col("path"), F.col("node")).alias("on_cycle"))


def roll_up(paths: DataFrame, own: DataFrame, value_cols: list[str]) -> DataFrame:
    """Totals per node: its own values plus those of every descendant.

    ``paths`` comes from :func:`ancestor_paths`; ``own`` holds ``node`` and the value
    columns. A node on a cycle keeps its own values as totals.
    """
    vals = paths.join(own, "node", "left").select(
        "node", "path", "on_cycle", *[F.coalesce(c, F.lit(0)).alias(c) for c in value_cols])
    contributions = vals.select(
        F.explode(F.array_union(F.array(F.col("node")), F.col("path"))).alias("anc"),
        *value_cols)
    totals = contributions.groupBy(F.col("anc").alias("node")).agg(
        *[F.sum(c).alias(f"total_{c}") for c in value_cols])
    out = vals.join(totals, "node", "left")
    return out.select(
        "node", *value_cols,
        *[F.when(F.col("on_cycle"), F.col(c)).otherwise(F.col(f"total_{c}")).alias(f"total_{c}")
          for c in value_cols])
