"""Reading dumps with their declared schema."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cloudgauge.sources.catalog import load_dumps, read_table, schema_mismatch
from cloudgauge.sources.schemas import TABLES


def test_schema_mismatch_reasons(spark):
    declared = StructType.fromDDL("id string, size int")
    assert schema_mismatch(declared, StructType.fromDDL("id string, size int, extra double")) is None
    assert schema_mismatch(declared, StructType.fromDDL("id string")) == "missing column size"
    assert "size is bigint" in schema_mismatch(declared, StructType.fromDDL("id string, size bigint"))


def test_extra_columns_are_pruned_and_order_is_declared(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="dump-")
    src = spark.read.parquet(os.path.join(data_dir, "odd", "nova_flavors.parquet"))
    shuffled = src.select(*reversed(src.columns), F.lit(1).alias("added_later"))
    shuffled.write.parquet(os.path.join(folder, "nova_flavors.parquet"))
    df = read_table(spark, folder, TABLES["nova_flavors"])
    assert df.schema == TABLES["nova_flavors"].schema
    assert df.count() == src.count()


def test_absent_and_unreadable_dumps(spark):
    folder = tempfile.mkdtemp(prefix="dump-")
    with pytest.raises(FileNotFoundError):
        read_table(spark, folder, TABLES["nova_flavors"])
    # A file that is not Parquet at all, made up for the test.
    with open(os.path.join(folder, "nova_flavors.parquet"), "w") as fh:
        fh.write("not parquet")
    with pytest.raises(ValueError, match="unreadable dump"):
        read_table(spark, folder, TABLES["nova_flavors"])


def test_damaged_dump_is_refused_and_the_rest_load(spark, data_dir):
    from cloudgauge import queries as q

    folder = tempfile.mkdtemp(prefix="dump-")
    os.symlink(os.path.join(data_dir, "odd", "nova_quotas.parquet"),
               os.path.join(folder, "nova_quotas.parquet"))
    # A damaged dump, made up for the test.
    with open(os.path.join(folder, "nova_flavors.parquet"), "w") as fh:
        fh.write("not parquet")
    got = {r["table_name"] for r in q.service_dump_load(spark, folder).collect()}
    assert got == {"nova_quotas"}


def test_every_part_file_is_checked(spark, tmp_path):
    """One part without a column, or with another type, refuses the table; its rows are not read."""
    flavors = spark.createDataFrame([(n, f"f{n}", "small", 2, 4, 1, 0, 0, None, False, True) for n in range(6)],
                                    TABLES["nova_flavors"].schema)
    bad = {"lacking": flavors.drop("vcpus"), "wider": flavors.withColumn("vcpus", F.col("vcpus").cast("long")),
           "fine": flavors.withColumn("extra", F.lit(1))}
    for name, part in bad.items():
        folder = tmp_path / name / "nova_flavors.parquet"
        flavors.repartition(3).write.parquet(str(folder))
        part.coalesce(1).write.mode("append").parquet(str(folder))
        catalog = load_dumps(spark, str(tmp_path / name))
        assert ("nova_flavors" in catalog.loaded()) == (name == "fine")
        assert name == "fine" or "vcpus" in catalog.failed["nova_flavors"]


def test_a_refreshed_folder_is_read_anew(spark, tmp_path):
    rows = [(1, "VCPU"), (2, "MEMORY_MB")]
    classes = spark.createDataFrame(rows, TABLES["placement_resource_classes"].schema)
    for size in (1, 2):
        classes.limit(size).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "placement_resource_classes.parquet"))
        assert load_dumps(spark, str(tmp_path))["placement_resource_classes"].count() == size
