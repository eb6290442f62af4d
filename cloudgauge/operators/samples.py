"""Metric families and the samples table.

A metric job returns a :class:`MetricSet`: one or more families, each a DataFrame
of label columns plus a ``value`` column. The set can be viewed wide (one column per
label, the form the jobs are checked in) or turned into rows of the samples table
``(service, metric, label_text, value)`` that all jobs share.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.labels import label_text, label_value

SAMPLES_SCHEMA = "service string, metric string, label_text string, value double"

# Help texts that differ from the family's short name, by subsystem and family.
HELP_OVERRIDES = {
    ("ironic", "node"): "Ironic node status",
    ("ironic", "up"): "Whether the Ironic baremetal service is up",
}


@dataclass
class Family:
    """One metric family: a short name, its label columns and a frame holding them."""

    name: str
    frame: DataFrame
    labels: tuple[str, ...] = ()
    help: str | None = None
    # When set, the frame holds several families and this column names each row's.
    name_col: str | None = None
    # Families with one row per row of the same source are computed in one pass over it.
    source: DataFrame | None = None
    texts: dict[str, Column] = field(default_factory=dict)
    value: Column | None = None

    @property
    def help_text(self) -> str:
        return self.help or self.name

    def metric_column(self):
        return F.col(self.name_col) if self.name_col else F.lit(self.name)


@dataclass
class MetricSet:
    """The families one job emits for one subsystem."""

    subsystem: str
    families: list[Family] = field(default_factory=list)
    columns: tuple[str, ...] | None = None

    def add(self, name: str, frame: DataFrame, labels: tuple[str, ...] = (),
            help: str | None = None) -> "MetricSet":
        self.families.append(Family(name, frame.select(*labels, F.col("value").cast("double")),
                                    labels, help))
        return self

    def add_rows(self, name: str, source: DataFrame, labels: dict[str, Column], value: Column) -> "MetricSet":
        """Add a family with one sample per row of ``source``; ``labels`` are text columns over it."""
        value = value.cast("double")
        frame = source.select(*[label.alias(key) for key, label in labels.items()], value.alias("value"))
        self.families.append(Family(name, frame, tuple(labels), source=source, texts=labels, value=value))
        return self

    def add_many(self, frame: DataFrame, family_col: str, labels: tuple[str, ...] = (),
                 names: tuple[str, ...] = ()) -> "MetricSet":
        """Add several families held in one frame; ``family_col`` names each row's family.

        ``names`` lists the families the frame may hold, for help text.
        """
        self.families.append(Family(",".join(names), frame.select(
            family_col, *labels, F.col("value").cast("double")), labels, None, family_col))
        return self

    def label_columns(self) -> list[str]:
        if self.columns is not None:
            return list(self.columns)
        seen: list[str] = []
        for fam in self.families:
            for lab in fam.labels:
                if lab not in seen:
                    seen.append(lab)
        return seen

    def wide(self) -> DataFrame:
        """Families as one frame; labels that a family lacks are empty text.

        A single-family set has no ``metric`` column.
        """
        cols = self.label_columns()
        if len(self.families) == 1 and self.families[0].name_col is None:
            fam = self.families[0]
            return fam.frame.select(*[_as_text(fam.frame, c) for c in cols], "value")
        parts = []
        for fam in self.families:
            exprs = [fam.metric_column().alias("metric")]
            for c in cols:
                if c in fam.labels:
                    exprs.append(_as_text(fam.frame, c))
                else:
                    exprs.append(F.lit("").alias(c))
            exprs.append(F.col("value"))
            parts.append(fam.frame.select(*exprs))
        return union_all(parts)

    def samples(self, prefix: str = "openstack", service: str | None = None) -> DataFrame:
        """Rows of the samples table, metric named ``<prefix>_<subsystem>_<family>``."""
        parts = []
        for fam in self.families:
            types = {f.name: f.dataType for f in fam.frame.schema.fields}
            labels = {lab: label_value(F.col(lab), types[lab]) for lab in fam.labels}
            parts.append(fam.frame.select(
                F.lit(service or self.subsystem).alias("service"),
                F.concat(F.lit(metric_name(prefix, self.subsystem, "") + "_"),
                         fam.metric_column()).alias("metric"),
                label_text(labels).alias("label_text"),
                F.col("value").cast("double").alias("value"),
            ))
        return union_all(parts)

    def helps(self, prefix: str = "openstack") -> dict[str, str]:
        out = {}
        for f in self.families:
            for name in (f.name.split(",") if f.name_col else [f.name]):
                out[metric_name(prefix, self.subsystem, name)] = f.help or name
        return out


def joint_samples(sets: list[MetricSet], prefix: str) -> DataFrame:
    """Rows of the samples table of several sets; each source of row-wise families is read once."""
    parts, shared = [], {}
    for ms in sets:
        for fam in ms.families:
            if fam.source is None:
                parts.append(MetricSet(ms.subsystem, [fam]).samples(prefix))
            else:
                shared.setdefault(id(fam.source), (fam.source, []))[1].append((ms.subsystem, fam))
    for source, families in shared.values():
        parts.append(source.select(F.inline(F.array(*(F.struct(
            F.lit(subsystem).alias("service"), F.lit(metric_name(prefix, subsystem, fam.name)).alias("metric"),
            label_text(fam.texts).alias("label_text"), fam.value.alias("value")) for subsystem, fam in families)))))
    return union_all(parts)


def metric_name(prefix: str, subsystem: str, family: str) -> str:
    """``<prefix>_<subsystem>_<family>``, leaving out empty parts."""
    return "_".join(p for p in (prefix, subsystem, family) if p)


def _as_text(frame: DataFrame, c: str) -> Column:
    dtype = {f.name: f.dataType for f in frame.schema.fields}[c]
    if isinstance(dtype, StringType):
        return F.col(c)
    return label_value(F.col(c), dtype).alias(c)


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Union by column name of one or more frames."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def count_family(frame: DataFrame) -> DataFrame:
    """A one-row frame with the row count of ``frame`` as ``value`` (0 on empty input)."""
    return frame.agg(F.count(F.lit(1)).cast("double").alias("value"))


def constant_family(frame: DataFrame, value: float) -> DataFrame:
    """A one-row frame with a fixed value, planned over ``frame`` so it stays a job of it."""
    return frame.agg(F.lit(float(value)).alias("value"))


def duplicate_series(samples: DataFrame) -> DataFrame:
    """Series held more than once: ``(metric, label_text, n)`` with ``n >= 2``.

    Series are counted by a 16-byte digest first. Label text is shuffled only for metrics with a
    repeated digest, and then compared exactly. Their names are few, whatever the number of
    series, and so are broadcast.
    """
    digest = samples.withColumns({"_m": F.xxhash64("metric"), "_l": F.xxhash64("label_text")})
    suspects = digest.groupBy("_m", "_l").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_m", "_l")
    return (digest.join(F.broadcast(suspects.select("_m").distinct()), "_m", "left_semi")
            .join(suspects, ["_m", "_l"], "left_semi").groupBy("metric", "label_text")
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))
