"""Column functions that clean sheet values on their way into the model.

Every function returns a Spark ``Column`` (or a ``DataFrame`` for the frame-wide
helpers), so the work stays inside whole-stage codegen; nothing here runs Python
per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType

# The white-space code points that Python's ``str.strip()`` removes: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.  Spark's ``trim`` only removes U+0020, so we pass the full
# set to ``btrim``.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Flag text accepted as true or false by the model's boolean columns, compared
# after stripping and lower-casing: whole words and their unique prefixes.
TRUE_WORDS = ("t", "tr", "tru", "true", "y", "ye", "yes", "on", "1")
FALSE_WORDS = ("f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0")

MONEY = DecimalType(10, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; keep case and inner spaces.

    Null stays null and a value of only white space becomes ``''``.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_strings(df: DataFrame) -> DataFrame:
    """Apply :func:`strip_text` to every ``StringType`` column, in one projection."""
    return df.select(
        *[
            strip_text(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def cast_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Cast resolved id columns to nullable 64-bit integers, leaving others alone."""
    wanted = set(cols)
    return df.select(
        *[
            F.col(f"`{f.name}`").cast(LongType()).alias(f.name) if f.name in wanted else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def _is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def overflows_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """True for a finite double that, once rounded, needs more integer digits than the type holds."""
    x = _col(c)
    wide = x.try_cast(DecimalType(38, scale))
    # Same scale as ``wide``: against decimal(38,0) Spark would round 99999999.99 up first.
    limit = F.lit(10 ** (precision - scale)).cast(DecimalType(38, scale))
    return _is_finite(x) & (wide.isNull() | (F.abs(wide) >= limit))


def to_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Round a double to ``decimal(precision, scale)``, half away from zero.

    The double's shortest decimal text is rounded, so 1.005 gives 1.01.  Null, NaN
    and infinity give null.  A value that needs more integer digits than the type
    holds fails the query instead of silently becoming null.
    """
    x = _col(c)
    return (
        F.when(~_is_finite(x), F.lit(None).cast(DecimalType(precision, scale)))
        .when(
            overflows_decimal(x, precision, scale),
            F.raise_error(F.concat(F.lit(f"value does not fit decimal({precision},{scale}): "), x.cast("string"))),
        )
        .otherwise(x.try_cast(DecimalType(38, scale)).cast(DecimalType(precision, scale)))
    )


def flag_value(c: Column | str) -> Column:
    """Parse flag text to a boolean; null for null and for text that is not a flag."""
    x = _col(c).cast(StringType())
    word = F.lower(strip_text(x))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def is_valid_flag(c: Column | str) -> Column:
    """True when the text is null or parses as a flag."""
    x = _col(c)
    return x.isNull() | flag_value(x).isNotNull()


def to_boolean(c: Column | str) -> Column:
    """Read flag text as a boolean the way the model's boolean columns accept it.

    Case and surrounding white space are ignored.  Null gives null; any other
    text that is not a flag fails the query.  Native booleans pass through.
    """
    x = _col(c).cast(StringType())
    return F.when(x.isNull(), F.lit(None).cast("boolean")).when(
        flag_value(x).isNotNull(), flag_value(x)
    ).otherwise(F.raise_error(F.concat(F.lit("invalid flag text: "), x)))


def stamp_load_time(df: DataFrame, load_time: _dt.datetime, col_name: str = "load_timestamp") -> DataFrame:
    """Give every row the same load timestamp (one instant per load)."""
    return df.withColumn(col_name, F.lit(load_time).cast("timestamp"))
