"""Label text of a metric sample.

A series is identified by its metric name and its labels. Labels are rendered as
``k="v"`` pairs sorted by key and joined by commas, with backslash, double quote and
newline in values escaped by a backslash, the form metrics exposition text uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType


def label_value(c: Column, data_type: DataType | None = None) -> Column:
    """Text of a label value: NULL as empty, booleans as true/false, numbers in decimal."""
    if isinstance(data_type, StringType):
        return F.coalesce(c, F.lit(""))
    if isinstance(data_type, BooleanType):
        return F.when(c, F.lit("true")).otherwise(F.lit("false"))
    return F.coalesce(c.cast("string"), F.lit(""))


def escape(c: Column) -> Column:
    """Escape backslash, double quote and newline with a backslash, as label values require."""
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit('"'), F.lit('\\"'))
    return F.replace(c, F.lit("\n"), F.lit("\\n"))


def label_text(labels: dict[str, Column]) -> Column:
    """``k1="v1",k2="v2"`` over the given label columns, keys in ascending order."""
    if not labels:
        return F.lit("")
    pairs = [F.concat(F.lit(f'{key}="'), escape(labels[key]), F.lit('"'))
             for key in sorted(labels)]
    return F.concat_ws(",", *pairs)
