"""Copy service tables from their live databases into Parquet dumps, split by key ranges.

Each table is read in parallel through Spark's JDBC source with one predicate per
key range. The predicates cover the key space exactly once: integer keys are cut
into equal ranges between their minimum and maximum, text keys (UUIDs, hex ids) at
fixed boundaries of their leading character; the first range also takes NULL keys.
So no row is read twice or missed, whatever the key values are.

Every table is written to a staging folder made for this run and then renamed to
``<out_dir>/<service>_<table>.parquet``. A table whose dump already exists was
completed by an earlier run (the rename happens only after a committed write), so a
restarted extraction redoes only the tables that are missing. Existing dumps are
never overwritten or deleted; a new extraction goes to a new folder.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from .schemas import TABLES, TableSpec

log = logging.getLogger(__name__)

# Errors that mean a service database could not be read; others are raised.
UNREACHABLE = (Py4JJavaError, AnalysisException, OSError)

# Boundaries of the leading character of text keys: the hex digits after "0".
HEX_BOUNDARIES = tuple("123456789abcdef")


def _quote(key: str) -> str:
    return f"`{key}`"


def integer_ranges(key: str, lo: int | None, hi: int | None, parts: int) -> list[str]:
    """Predicates cutting ``[lo, hi]`` into ``parts`` ranges; the ends are open.

    The first predicate also takes keys below ``lo`` and NULL keys, the last those
    above ``hi``, so rows added after the bounds were read are not lost.
    """
    k = _quote(key)
    if lo is None or hi is None or parts <= 1 or hi <= lo:
        return [f"{k} IS NOT NULL OR {k} IS NULL"]
    step = max(1, -(-(hi - lo + 1) // parts))
    cuts = list(range(lo + step, hi + 1, step))
    preds = [f"{k} < {cuts[0]} OR {k} IS NULL"] if cuts else []
    for a, b in zip(cuts, cuts[1:]):
        preds.append(f"{k} >= {a} AND {k} < {b}")
    preds.append(f"{k} >= {cuts[-1]}" if cuts else f"{k} IS NOT NULL OR {k} IS NULL")
    return preds


def text_ranges(key: str, boundaries: Iterable[str] = HEX_BOUNDARIES) -> list[str]:
    """Predicates cutting text keys at ``boundaries`` (ascending); the ends are open."""
    k = _quote(key)
    cuts = sorted(set(boundaries))
    if not cuts:
        return [f"{k} IS NOT NULL OR {k} IS NULL"]
    preds = [f"{k} < '{cuts[0]}' OR {k} IS NULL"]
    for a, b in zip(cuts, cuts[1:]):
        preds.append(f"{k} >= '{a}' AND {k} < '{b}'")
    preds.append(f"{k} >= '{cuts[-1]}'")
    return preds


def conform(frame: DataFrame, spec: TableSpec) -> DataFrame:
    """The declared columns in declared order and types.

    Flags become booleans; database times become zone-less times as read in the
    session time zone, which :func:`cloudgauge.session.build_session` sets to UTC.
    """
    return frame.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in spec.schema.fields])


@dataclass
class JdbcService:
    """One service database: its JDBC URL and connection properties."""

    service: str
    url: str
    properties: dict[str, str]
    parts: int = 8

    def bounds(self, spark: SparkSession, spec: TableSpec, key: str) -> tuple[int | None, int | None]:
        query = (f"(SELECT MIN({_quote(key)}) AS lo, MAX({_quote(key)}) AS hi "
                 f"FROM {spec.source_table}) bounds")
        row = spark.read.jdbc(self.url, query, properties=self.properties).first()
        return (None, None) if row is None else (row["lo"], row["hi"])

    def predicates(self, spark: SparkSession, spec: TableSpec) -> list[str]:
        key = spec.key[0]
        if isinstance(spec.schema[key].dataType, IntegralType):
            lo, hi = self.bounds(spark, spec, key)
            return integer_ranges(key, lo, hi, self.parts)
        return text_ranges(key)

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        preds = self.predicates(spark, spec)
        frame = spark.read.jdbc(self.url, spec.source_table, predicates=preds,
                                properties=self.properties)
        return conform(frame, spec)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _rename(spark: SparkSession, src: str, dst: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    return s.getFileSystem(conf).rename(s, d)


def extract_tables(spark: SparkSession, read: Callable[[SparkSession, TableSpec], DataFrame],
                   service: str, tables: Iterable[str], out_dir: str) -> list[tuple[str, str, int]]:
    """Dump each table that has no dump yet; ``(service, table_name, rows_written)`` per table.

    ``read`` returns the table's rows as a DataFrame (for a database,
    :meth:`JdbcService.read`). Tables dumped by an earlier run are counted from their
    dump and not read again.
    """
    out: list[tuple[str, str, int]] = []
    staging = os.path.join(out_dir, "_staging", uuid.uuid4().hex)
    for name in tables:
        spec = TABLES[name]
        final = os.path.join(out_dir, f"{name}.parquet")
        if not _exists(spark, final):
            temp = os.path.join(staging, f"{name}.parquet")
            read(spark, spec).write.mode("errorifexists").parquet(temp)
            if not _rename(spark, temp, final):
                raise OSError(f"could not publish dump {final}")
        rows = spark.read.parquet(final).count()
        out.append((service, name, rows))
    return out


def extract_services(spark: SparkSession, services: Iterable[JdbcService], out_dir: str,
                     tables_of: Callable[[str], list[str]]) -> DataFrame:
    """Extract every configured service; one that cannot be reached gives no rows."""
    rows: list[tuple[str, str, int]] = []
    for svc in services:
        try:
            rows += extract_tables(spark, svc.read, svc.service, tables_of(svc.service), out_dir)
        except UNREACHABLE as exc:
            log.warning("service %s not extracted: %s", svc.service, exc)
    return spark.createDataFrame(rows, "service string, table_name string, rows_written bigint")
