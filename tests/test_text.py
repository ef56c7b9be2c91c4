"""Text output: both CSV dialects, relabelling, preambles and report files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cpuledger.functions.text import relabel, render_plain, render_quoted


def test_both_dialects_on_awkward_values(spark):
    schema = T.StructType([T.StructField(f"c{i}", t) for i, t in enumerate(
        [T.IntegerType(), T.StringType(), T.StringType(), T.StringType(), T.StringType(), T.StringType()])])
    df = spark.createDataFrame([(1, "a,b", None, 'q"x', "b\\s", "")], schema)
    assert df.select(render_plain(df)).first()[0] == '1,a,b,NULL,q"x,b\\\\s,'
    assert df.select(render_quoted(df)).first()[0] == '"1","a,b",\\N,"q\\"x","b\\\\s",""'


def test_control_characters(spark):
    df = spark.createDataFrame([("x\ty\nz\x00",)], "s string")
    assert df.select(render_plain(df)).first()[0] == "x\\ty\\nz\\0"
    assert df.select(render_quoted(df)).first()[0] == '"x\ty\\\nz\\0"'


def test_timestamps_and_decimals_in_the_quoted_dialect(spark):
    import datetime as dt
    from decimal import Decimal

    df = spark.createDataFrame(
        [(dt.datetime(2017, 7, 1, 1, 2, 3), dt.datetime(2017, 7, 1, 1, 2, 3, 500), Decimal("2"))],
        "a timestamp_ntz, b timestamp_ntz, c decimal(18,4)",
    )
    assert df.select(render_quoted(df)).first()[0] == (
        '"2017-07-01 01:02:03","2017-07-01 01:02:03.000500","2.0000"'
    )


def test_relabel_is_ascii_case_blind_and_literal(spark):
    df = spark.createDataFrame([("A2c2 and a2C2x, https://a2c2.example.org",), (None,), ("ÀRC á2c2",)], "s string")
    out = [r[0] for r in df.select(relabel(F.col("s"), "a2c2", "$1\\ARC")).collect()]
    assert out == ["$1\\ARC and $1\\ARCx, https://$1\\ARC.example.org", None, "ÀRC á2c2"]
    with pytest.raises(ValueError):
        relabel(F.col("s"), "a.c", "x")
