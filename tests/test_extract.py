"""Key-range splitting and restartable dumps of the extraction job.

No database runs here, so the reads are served from the sample dumps through the
same predicates a database would receive.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cloudgauge.sources.catalog import load_dumps
from cloudgauge.sources.extract import conform, extract_tables, integer_ranges, text_ranges
from cloudgauge.sources.schemas import TABLES


def _matches(df, preds):
    hits = sum(F.when(F.expr(p), F.lit(1)).otherwise(F.lit(0)) for p in preds)
    return [r["n"] for r in df.select(hits.alias("n")).distinct().collect()]


@pytest.mark.parametrize("table,key", [("nova_instances", "id"), ("cinder_volumes", "id"),
                                       ("neutron_ports", "id"), ("neutron_ipallocations", "ip_address")])
def test_every_row_in_exactly_one_range(spark, data_dir, table, key):
    df = load_dumps(spark, os.path.join(data_dir, "odd"))[table]
    if key == "id" and table == "nova_instances":
        b = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
        preds = integer_ranges(key, b["lo"], b["hi"], 7)
        # Rows outside the bounds read at planning time are still covered.
        extra = spark.createDataFrame([(b["lo"] - 5,), (b["hi"] + 5,), (None,)], "id bigint")
        assert _matches(extra, preds) == [1]
    else:
        preds = text_ranges(key)
        extra = spark.createDataFrame([("",), ("Z",), ("zz",), (None,), ("0",), ("f",)], f"{key} string")
        assert _matches(extra, preds) == [1]
    assert _matches(df, preds) == [1]


def test_degenerate_bounds():
    assert integer_ranges("id", None, None, 8) == ["`id` IS NOT NULL OR `id` IS NULL"]
    assert integer_ranges("id", 1, 3, 8) == ["`id` < 2 OR `id` IS NULL", "`id` >= 2 AND `id` < 3", "`id` >= 3"]
    assert len(integer_ranges("id", 5, 5, 8)) == 1


def test_dumps_written_once_and_resumed(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    calls = []

    def read(session, spec):
        calls.append(spec.name)
        table = session.read.parquet(os.path.join(source, f"{spec.name}.parquet"))
        key = spec.key[0]
        preds = text_ranges(key) if spec.schema[key].dataType.typeName() == "string" else \
            integer_ranges(key, *table.agg(F.min(key), F.max(key)).first(), 5)
        parts = [table.filter(F.expr(p)) for p in preds]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return conform(out, spec)

    out_dir = tempfile.mkdtemp(prefix="extract-")
    names = ["nova_instances", "neutron_ports", "cinder_volumes"]
    first = extract_tables(spark, read, "test", names, out_dir)
    want = {n: spark.read.parquet(os.path.join(source, f"{n}.parquet")).count() for n in names}
    assert {t: r for _, t, r in first} == want
    for n in names:
        assert spark.read.parquet(os.path.join(out_dir, f"{n}.parquet")).schema == TABLES[n].schema
    # A restart finds every dump complete and reads nothing again.
    calls.clear()
    again = extract_tables(spark, read, "test", names, out_dir)
    assert calls == [] and again == first
