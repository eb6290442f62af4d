"""Typed catalog of service tables read from Parquet dumps.

A dump folder holds one Parquet file or folder per table, named after the table
(``nova_instances.parquet``). Every table is read with its declared schema. A table
whose file lacks a declared column, or holds one with another type, is refused; the
other tables still load. Extra columns in a file are ignored.
"""

from __future__ import annotations

import json
import os
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .schemas import TABLES, TableSpec


# Part files whose footers one task reads.
FOOTERS_PER_TASK = 200

_PROBE_LOCK = threading.Lock()


class MissingTable(LookupError):
    """A job needs a table that did not load."""


class RefusedTable(MissingTable):
    """A table is in the dump but could not be used; it must not count as absent."""


@dataclass
class Catalog:
    """Service tables by name, plus the reason each refused table failed.

    Tables of a dump folder are probed lazily: a table is located, its schema
    checked and its scan planned the first time a job asks for it.
    """

    spark: SparkSession
    frames: dict[str, DataFrame] = field(default_factory=dict)
    failed: dict[str, str] = field(default_factory=dict)
    present: set[str] = field(default_factory=set)
    dump_dir: str | None = None
    probed: set[str] = field(default_factory=set)
    listing: set[str] | None = None
    views: dict[str, DataFrame] = field(default_factory=dict)
    locks: dict[str, threading.Lock] = field(default_factory=dict)

    def _probe(self, name: str) -> None:
        with _PROBE_LOCK:
            if self.dump_dir is None or name in self.probed or name not in TABLES:
                return
            if self.listing is None:
                self.listing = dump_names(self.spark, self.dump_dir)
            lock = self.locks.setdefault(name, threading.Lock())
        with lock:  # whoever asks meanwhile waits until the table is read or refused
            if name in self.probed:
                return
            if f"{name}.parquet" in self.listing:
                try:
                    self.frames[name] = read_table(self.spark, self.dump_dir, TABLES[name])
                    self.present.add(name)
                except FileNotFoundError:
                    pass
                except ValueError as exc:
                    self.present.add(name)
                    self.failed[name] = str(exc)
            self.probed.add(name)

    def _probe_all(self) -> None:
        # Schema checks read one footer per table; they run side by side.
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(self._probe, list(TABLES)))

    def get(self, name: str) -> DataFrame | None:
        """A table, or None if the dump does not hold it; raises ``RefusedTable`` if unusable."""
        self._probe(name)
        if name in self.failed:
            raise RefusedTable(self.failed[name])
        return self.frames.get(name)

    def has(self, *names: str) -> bool:
        """Whether the dump holds all tables; raises ``RefusedTable`` if one is unusable."""
        return all(self.get(n) is not None for n in names)

    def __getitem__(self, name: str) -> DataFrame:
        frame = self.get(name)
        if frame is None:
            raise MissingTable(name)
        return frame

    def loaded(self) -> set[str]:
        self._probe_all()
        return set(self.frames)

    def configured_subsystems(self) -> set[str]:
        """Subsystems with at least one table in the dump, loaded or refused."""
        self._probe_all()
        return {TABLES[n].subsystem for n in self.present if n in TABLES}

    def view(self, name: str, build) -> DataFrame:
        """A derived view that several jobs read, built once per catalog.

        Jobs that share a view get the same DataFrame, so within one plan (a
        snapshot's union) Spark can reuse its identical exchanges. It is not
        persisted: the shared views join large tables only to small ones, and
        re-reading the pruned columns costs less than caching whole rows (measured).
        """
        with _PROBE_LOCK:
            frame = self.views.get(name)
        if frame is None:
            built = build(self)
            with _PROBE_LOCK:
                frame = self.views.setdefault(name, built)
        return frame

    def register_views(self) -> None:
        self._probe_all()
        for name, frame in self.frames.items():
            frame.createOrReplaceTempView(name)

    def with_table(self, name: str, frame: DataFrame) -> "Catalog":
        """A copy of the catalog with one more (derived or supplied) table."""
        self._probe_all()
        frames = dict(self.frames)
        frames[name] = frame
        return Catalog(self.spark, frames, dict(self.failed), set(self.present) | {name})


def schema_mismatch(declared: StructType, found: StructType) -> str | None:
    """Why a file's schema cannot serve a declared schema, or None when it can."""
    by_name = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in by_name:
            return f"missing column {f.name}"
        if by_name[f.name] != f.dataType:
            return (f"column {f.name} is {by_name[f.name].simpleString()}, "
                    f"declared {f.dataType.simpleString()}")
    return None


def _listing(spark: SparkSession, dump_dir: str, parts: bool = False) -> list[tuple[str, int, int]]:
    """``(name, length, modification time)`` of each entry of a folder; empty when absent.

    With ``parts``, the files inside its subfolders are listed too: on object stores a folder
    itself has no size or time that would change with them.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(dump_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        found.append((name, status.getLen(), status.getModificationTime()))
        if parts and status.isDirectory():
            found += [(f"{name}/{part.getPath().getName()}", part.getLen(), part.getModificationTime())
                      for part in fs.listStatus(status.getPath())]
    return sorted(found)


def dump_names(spark: SparkSession, dump_dir: str) -> set[str]:
    """Names of the entries of a dump folder, from one listing of its file system.

    Listing once through the Hadoop file system (local, HDFS or object store alike)
    avoids one failed read per declared table that the dump does not hold.
    """
    return {name for name, _, _ in _listing(spark, dump_dir)}


def dump_files(spark: SparkSession, dump_dir: str) -> list[tuple[str, int, int]]:
    """``(name, length, modification time)`` of every file of a dump folder, part files included."""
    return _listing(spark, dump_dir, parts=True)


def _dump_path(dump_dir: str, name: str) -> str:
    return os.path.join(dump_dir, f"{name}.parquet")


def part_schemas(spark: SparkSession, files: list[str]) -> list[StructType] | None:
    """The distinct schemas of Parquet files, read from their footers by Spark tasks.

    None if the tasks cannot open the files, as on file systems that only Spark has access to.
    """
    def read(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem
        from pyspark.sql.pandas.types import from_arrow_schema

        for batch in batches:
            found = set()
            for uri in batch["file"].to_pylist():
                try:
                    system, path = FileSystem.from_uri(uri)
                except (pa.ArrowInvalid, OSError):
                    found.add("")
                    continue
                with system.open_input_file(path) as file:
                    found.add(from_arrow_schema(pq.read_schema(file), prefer_timestamp_ntz=True).json())
            yield pa.RecordBatch.from_pydict({"schema": sorted(found)})

    listed = spark.createDataFrame([(name,) for name in files], "file string").repartition(1 + len(files) // FOOTERS_PER_TASK)
    found = [row["schema"] for row in listed.mapInArrow(read, "schema string").distinct().collect()]
    return None if "" in found else [StructType.fromJson(json.loads(schema)) for schema in found]


def read_table(spark: SparkSession, dump_dir: str, spec: TableSpec) -> DataFrame:
    """Read one dump with its declared schema after checking the file's own schema.

    Raises ``FileNotFoundError`` when the dump is absent and ``ValueError`` when the
    columns or types of any of its part files differ from the declaration. When they match, the declared
    columns are selected in declared order from the same read, so the files are
    listed once; extra columns are pruned before the scan.
    """
    path = _dump_path(dump_dir, spec.name)
    try:
        frame = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(path) from None
        raise ValueError(f"{spec.name}: unreadable dump: {exc}") from None
    except Py4JJavaError as exc:
        # The footer could not be read (a damaged or foreign file): refuse the table.
        raise ValueError(f"{spec.name}: unreadable dump: {str(exc)[:200]}") from None
    # Spark shows the schema of one part only, and would read a column that others lack as NULL.
    parts = frame.inputFiles()
    try:
        found = part_schemas(spark, parts) if len(parts) > 1 else None
    except PySparkException as exc:
        raise ValueError(f"{spec.name}: unreadable dump: {str(exc)[:200]}") from None
    for schema in found or [frame.schema]:
        problem = schema_mismatch(spec.schema, schema)
        if problem:
            raise ValueError(f"{spec.name}: {problem}")
    return frame.select(*[F.col(f.name) for f in spec.schema.fields])


# Catalogs already probed in this process, by session and dump folder, with the
# folder listing they were probed against.
_CATALOGS: dict[tuple[str, int, str], tuple[list[tuple[str, int, int]], Catalog]] = {}


def load_dumps(spark: SparkSession, dump_dir: str, reuse: bool = True) -> Catalog:
    """A catalog over the declared tables found in ``dump_dir``, probed on first use.

    With ``reuse``, a catalog made earlier in the same session for the same folder is
    returned while the folder's listing (entry names, sizes and modification times)
    is unchanged, so jobs run one after another do not re-read the dump footers.
    """
    if not reuse:
        return Catalog(spark, dump_dir=dump_dir)
    key = (spark.sparkContext.applicationId, spark._jsparkSession.hashCode(),
           os.path.abspath(dump_dir))
    listing = _listing(spark, dump_dir, parts=True)
    with _PROBE_LOCK:
        cached = _CATALOGS.get(key)
        if cached is not None and cached[0] == listing:
            return cached[1]
        catalog = Catalog(spark, dump_dir=dump_dir)
        catalog.listing = {name for name, _, _ in listing}
        _CATALOGS[key] = (listing, catalog)
    return catalog


def dump_load_report(catalog: Catalog) -> DataFrame:
    """One row per loaded table: its name and the number of rows in the dump.

    Soft-deleted rows and repeated rows all count. Each count is a metadata-backed
    aggregate over the Parquet scan; the per-table counts are unioned into one job.
    """
    parts = [
        frame.agg(F.count(F.lit(1)).alias("rows_read"))
        .select(F.lit(name).alias("table_name"), F.col("rows_read"))
        for name, frame in sorted((n, catalog[n]) for n in catalog.loaded())
    ]
    if not parts:
        return catalog.spark.createDataFrame([], "table_name string, rows_read bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Rows per dump of the tables a typical identity, compute, block storage and
# networking dump holds, as a plain SQL statement over the dumps registered as views.
DUMP_ROW_COUNTS_SQL = """
SELECT 'cinder_quota_usages' AS table_name, count(*) AS rows_read FROM cinder_quota_usages
UNION ALL SELECT 'cinder_quotas', count(*) FROM cinder_quotas
UNION ALL SELECT 'cinder_volume_types', count(*) FROM cinder_volume_types
UNION ALL SELECT 'cinder_volumes', count(*) FROM cinder_volumes
UNION ALL SELECT 'keystone_project', count(*) FROM keystone_project
UNION ALL SELECT 'neutron_ipallocationpools', count(*) FROM neutron_ipallocationpools
UNION ALL SELECT 'neutron_ipallocations', count(*) FROM neutron_ipallocations
UNION ALL SELECT 'neutron_ports', count(*) FROM neutron_ports
UNION ALL SELECT 'neutron_routers', count(*) FROM neutron_routers
UNION ALL SELECT 'placement_allocations', count(*) FROM placement_allocations
UNION ALL SELECT 'placement_resource_classes', count(*) FROM placement_resource_classes
UNION ALL SELECT 'neutron_subnets', count(*) FROM neutron_subnets
UNION ALL SELECT 'nova_compute_nodes', count(*) FROM nova_compute_nodes
UNION ALL SELECT 'nova_flavors', count(*) FROM nova_flavors
UNION ALL SELECT 'nova_instances', count(*) FROM nova_instances
UNION ALL SELECT 'nova_quotas', count(*) FROM nova_quotas
"""
