"""Column functions: stripping, decimal and boolean casts, key casts, load stamps."""

from __future__ import annotations

import datetime as _dt
import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sheetmart.functions import (
    FALSE_WORDS,
    TRUE_WORDS,
    WHITESPACE,
    cast_keys,
    stamp_load_time,
    strip_strings,
    strip_text,
    to_boolean,
    to_decimal,
)

TEXT = StructType([StructField("s", StringType())])
PYTHON_SPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def test_whitespace_set_is_pythons():
    assert sorted(WHITESPACE) == sorted(PYTHON_SPACE)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(PYTHON_SPACE) + list("aZé 世​")), max_size=12), max_size=30))
def test_strip_text_equals_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], TEXT)
    got = [r[0] for r in df.select(strip_text("s")).collect()]
    assert got == [v.strip() for v in values] + [None]


def test_strip_strings_touches_only_text(spark):
    schema = StructType([StructField("a", StringType()), StructField("x", DoubleType())])
    df = spark.createDataFrame([("  In Network\t", 1.5), (None, None)], schema)
    out = strip_strings(df)
    assert out.schema == df.schema
    assert out.collect() == [("In Network", 1.5), (None, None)]


@pytest.mark.parametrize(
    "value, expected",
    [
        (1.005, "1.01"),
        (-0.125, "-0.13"),
        (2.675, "2.68"),
        (0.0, "0.00"),
        (12.5, "12.50"),
        (99999999.994, "99999999.99"),
        (None, None),
        (float("nan"), None),
        (float("inf"), None),
    ],
)
def test_to_decimal_rounds_half_away_from_zero(spark, value, expected):
    df = spark.createDataFrame([(value,)], StructType([StructField("x", DoubleType())]))
    got = df.select(to_decimal("x").alias("d")).first()[0]
    assert got == (decimal.Decimal(expected) if expected is not None else None)


def test_to_decimal_overflow_fails(spark):
    df = spark.createDataFrame([(123456789.0,)], StructType([StructField("x", DoubleType())]))
    with pytest.raises(PySparkException):
        df.select(to_decimal("x")).collect()


def test_to_boolean_words(spark):
    words = [(w,) for w in TRUE_WORDS] + [(w,) for w in FALSE_WORDS]
    words += [(" Yes",), ("NO\t",), ("On",), (None,)]
    df = spark.createDataFrame(words, TEXT)
    got = [r[0] for r in df.select(to_boolean("s")).collect()]
    expected = [True] * len(TRUE_WORDS) + [False] * len(FALSE_WORDS) + [True, False, True, None]
    assert got == expected


@pytest.mark.parametrize("bad", ["maybe", "TBD", "o", "2", ""])
def test_to_boolean_rejects_other_text(spark, bad):
    df = spark.createDataFrame([(bad,)], TEXT)
    with pytest.raises(PySparkException):
        df.select(to_boolean("s")).collect()


def test_cast_keys_gives_nullable_longs(spark):
    df = spark.createDataFrame([(1, "7"), (None, None)], "a int, b string")
    out = cast_keys(df, ["a", "b"])
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "bigint"]
    assert out.collect() == [(1, 7), (None, None)]


def test_stamp_load_time_is_one_instant(spark):
    when = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)
    out = stamp_load_time(spark.range(50).repartition(4), when)
    stamps = out.agg(F.countDistinct("load_timestamp"), F.min("load_timestamp")).first()
    assert stamps[0] == 1
    assert stamps[1] == _dt.datetime(2026, 1, 1)


def test_strip_text_mixed_edges(spark):
    values = [" \u00a0x\u3000 ", "\t \u2028 ", " ", " y ", "", "a\u00a0b", " \u0085 z"]
    df = spark.createDataFrame([(v,) for v in values], TEXT)
    assert [r[0] for r in df.select(strip_text("s")).collect()] == [v.strip() for v in values]
