"""The streaming status counts against the batch count over the same rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cloudgauge import queries as q
from cloudgauge.plans import nova
from cloudgauge.sources.catalog import load_dumps
from cloudgauge.streaming import current_counts, run_status_counts

from oracle import assert_same_rows


def _batch_counts(instances):
    live = instances.filter(F.col("deleted") == 0)
    return (live.select(nova.server_status(F.col("vm_state"), F.col("task_state")).alias("status"))
            .groupBy("status").agg(F.count(F.lit(1)).alias("instances")))


def _as_dict(df):
    return {r["status"]: r["instances"] for r in df.collect()}


def test_whole_table_matches_sql(spark, data_dir):
    dump_dir = os.path.join(data_dir, "sf0.01")
    state = tempfile.mkdtemp(prefix="stream-state-")
    assert_same_rows(q.instance_state_stream_counts(spark, dump_dir, state_dir=state),
                     dump_dir, nova.SERVER_STATE_COUNTS_SQL)


def test_files_arriving_and_restart(spark, data_dir):
    instances = load_dumps(spark, os.path.join(data_dir, "odd"))["nova_instances"]
    parts = instances.randomSplit([1.0, 1.0, 1.0], seed=7)
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, sink, ckpt = (os.path.join(root, d) for d in ("in", "sink", "ckpt"))
    os.makedirs(source)

    def land(i, frame):
        frame.coalesce(1).write.parquet(os.path.join(root, f"stage{i}"))
        for name in os.listdir(os.path.join(root, f"stage{i}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(root, f"stage{i}", name), os.path.join(source, f"f{i}.parquet"))

    land(0, parts[0])
    land(1, parts[1])
    run_status_counts(spark, source, sink, ckpt, max_files_per_trigger=1)
    assert _as_dict(current_counts(spark, sink)) == _as_dict(_batch_counts(parts[0].unionByName(parts[1])))

    # A restart with no new file changes nothing; a new file is added once.
    run_status_counts(spark, source, sink, ckpt, max_files_per_trigger=1)
    assert _as_dict(current_counts(spark, sink)) == _as_dict(_batch_counts(parts[0].unionByName(parts[1])))
    land(2, parts[2])
    run_status_counts(spark, source, sink, ckpt, max_files_per_trigger=1)
    assert _as_dict(current_counts(spark, sink)) == _as_dict(_batch_counts(instances))

    # The same rows arriving again count twice.
    land(3, parts[2])
    run_status_counts(spark, source, sink, ckpt, max_files_per_trigger=1)
    assert _as_dict(current_counts(spark, sink)) == _as_dict(
        _batch_counts(instances.unionByName(parts[2])))
