"""Column-level functions: trimming, casting and stamping."""

from sheetmart.functions.text import (
    FALSE_WORDS,
    MONEY,
    TRUE_WORDS,
    WHITESPACE,
    cast_keys,
    flag_value,
    is_valid_flag,
    stamp_load_time,
    strip_strings,
    strip_text,
    to_boolean,
    to_decimal,
)

__all__ = [
    "FALSE_WORDS",
    "MONEY",
    "TRUE_WORDS",
    "WHITESPACE",
    "cast_keys",
    "flag_value",
    "is_valid_flag",
    "stamp_load_time",
    "strip_strings",
    "strip_text",
    "to_boolean",
    "to_decimal",
]
