"""Label text and sample value spelling of the samples table and its text export."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType

from cloudgauge.functions.labels import label_text, label_value


def test_label_text_sorted_and_escaped(spark):
    df = spark.createDataFrame([('a"b', "c\\d", "e\nf", None)], "z string, a string, m string, n string")
    text = df.select(label_text({
        "z": label_value(F.col("z"), StringType()), "a": label_value(F.col("a"), StringType()),
        "m": label_value(F.col("m"), StringType()), "n": label_value(F.col("n"), StringType()),
    }).alias("t")).first()["t"]
    assert text == 'a="c\\\\d",m="e\\nf",n="",z="a\\"b"'


def test_label_values_of_other_types(spark):
    df = spark.createDataFrame([(True, None, 7, None)], "b boolean, nb boolean, i int, ni int")
    row = df.select(label_value(F.col("b"), BooleanType()).alias("b"),
                    label_value(F.col("nb"), BooleanType()).alias("nb"),
                    label_value(F.col("i"), IntegerType()).alias("i"),
                    label_value(F.col("ni"), IntegerType()).alias("ni")).first()
    assert (row["b"], row["nb"], row["i"], row["ni"]) == ("true", "false", "7", "")
