"""The command line lists and runs jobs."""

from __future__ import annotations

import os
import tempfile

from cloudgauge.__main__ import main


def test_run_writes_result(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["run", "cinder_volume_count", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
