"""Row-level cleaning operators: projection, required-column filters, dedup, conflicts.

All of them are narrow transformations or a single aggregation, so Catalyst can
push the filters and column lists into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sheetmart.functions.text import strip_strings, strip_text


def q(name: str) -> Column:
    """Column reference that tolerates spaces and dots in display headers."""
    return F.col(f"`{name}`")


def select_as(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``source -> target`` columns, renaming display headers to model names."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[q(src).alias(dst) for src, dst in pairs])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns that are no longer needed; the rest keep their order."""
    return df.drop(*cols)


def filter_required(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is non-null; empty text counts as present."""
    cond = None
    for c in cols:
        term = q(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def filter_nonblank(df: DataFrame, col_name: str) -> DataFrame:
    """Drop rows whose (already stripped) label is empty or null."""
    return df.where(q(col_name).isNotNull() & (q(col_name) != F.lit("")))


def labels_as_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast label and code columns to text so that numeric labels can be stripped."""
    wanted = set(cols)
    return df.select(
        *[
            q(f.name).cast(StringType()).alias(f.name) if f.name in wanted else q(f.name)
            for f in df.schema.fields
        ]
    )


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct over the projected raw values; nulls equal nulls and NaN equals NaN."""
    return (df.select(*[q(c) for c in cols]) if cols else df).distinct()


def dedupe_clean(df: DataFrame) -> DataFrame:
    """Strip every text column, then merge rows that became equal."""
    return strip_strings(df).distinct()


def ignore_conflicts(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Keep the first row per key in ``order_by`` order (ascending, nulls last).

    Implemented as one ``min`` of a struct per key, which Spark pre-aggregates on
    the map side, so a key that holds a large share of the rows does not end up
    in one task the way a ``row_number`` window would.  When ``existing`` is given,
    keys already present there are skipped as well.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    order_fields = []
    for i, c in enumerate(order_by):
        order_fields += [q(c).isNull().alias(f"_n{i}"), q(c).alias(f"_o{i}")]
    packed = F.struct(*order_fields, *[q(c).alias(f"_v_{c}") for c in rest])
    out = df.groupBy(*[q(k) for k in key]).agg(F.min(packed).alias("_first"))
    out = out.select(*[q(k) for k in key], *[F.col(f"_first.`_v_{c}`").alias(c) for c in rest])
    out = out.select(*df.columns)
    if existing is not None:
        out = out.join(existing.select(*key), on=list(key), how="left_anti")
    return out


def strip_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip only the named columns."""
    wanted = set(cols)
    return df.select(*[strip_text(q(c)).alias(c) if c in wanted else q(c) for c in df.columns])
