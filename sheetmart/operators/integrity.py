"""Declared constraints as data-quality operators.

Parquet tables enforce neither keys nor ``NOT NULL``, so each constraint of a
model table becomes an aggregation or an anti-join that returns its violations.
A :class:`TableSpec` states the constraints once; :func:`validate` runs them all
and raises :class:`ValidationError` before anything is published.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sheetmart.operators.clean import q


class ValidationError(Exception):
    """Raised when a table breaks one of its declared constraints."""


@dataclass(frozen=True)
class Reference:
    """``column`` of the child refers to ``parent_column`` of table ``parent``."""

    column: str
    parent: str
    parent_column: str
    on_delete_cascade: bool = False


@dataclass(frozen=True)
class TableSpec:
    """Schema and constraints of one model table."""

    name: str
    schema: StructType
    id_col: str | None = None
    unique: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    not_null: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def keys(self) -> tuple[str, ...]:
        """Columns whose values must not repeat: the id and the unique columns."""
        return ((self.id_col,) if self.id_col else ()) + tuple(self.unique)


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name`` and ``null_count`` (0 when none), in one pass."""
    counts = df.agg(*[F.count_if(q(c).isNull()).alias(f"_c{i}") for i, c in enumerate(cols)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("null_count")) for i, c in enumerate(cols)]
    return counts.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column_name", "_p.null_count")


def check_unique(df: DataFrame, key: str, count_col: str = "row_count") -> DataFrame:
    """Non-null values of ``key`` that occur in more than one row, with their counts."""
    return (
        df.where(q(key).isNotNull())
        .groupBy(q(key).alias(key))
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None, count_col: str = "row_count") -> DataFrame:
    """Non-null references of ``child.on`` with no parent row, with their row counts.

    Values are pre-aggregated before the anti-join, so a value held by a large
    share of the child's rows is one record by the time it is shuffled.
    """
    parent_on = parent_on or on
    refs = child.where(q(on).isNotNull()).groupBy(q(on).alias(on)).agg(F.count(F.lit(1)).alias(count_col))
    parents = parent.select(q(parent_on).alias("_parent"))
    return refs.join(parents, F.col(on) == F.col("_parent"), "left_anti")


_AUDIT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("check", StringType()),
        StructField("column_name", StringType()),
        StructField("violations", LongType()),
    ]
)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether two frames with the same columns hold the same rows equally often, nulls equal, in one comparison."""
    signed = left.withColumn("_n", F.lit(1)).union(right.withColumn("_n", F.lit(-1)))
    return signed.groupBy(*[q(c) for c in left.columns]).agg(F.sum("_n").alias("_n")).where("_n <> 0").isEmpty()


def audit(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    """All constraints of ``specs`` over ``tables``: one row per check with its violation count.

    ``not_null`` counts null rows, ``unique`` counts rows whose value occurs more
    than once, and ``foreign_key`` counts non-null references without a parent.
    """
    parts: list[DataFrame] = []
    for spec in specs:
        df = tables[spec.name]
        if spec.not_null:
            parts.append(
                check_not_null(df, spec.not_null).select(
                    F.lit(spec.name).alias("table_name"),
                    F.lit("not_null").alias("check"),
                    "column_name",
                    F.col("null_count").alias("violations"),
                )
            )
        for key in spec.keys:
            dup = check_unique(df, key).agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("violations"))
            parts.append(dup.select(F.lit(spec.name).alias("table_name"), F.lit("unique").alias("check"), F.lit(key).alias("column_name"), "violations"))
        for ref in spec.references:
            orphans = check_foreign_key(df, tables[ref.parent], ref.column, ref.parent_column).agg(
                F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("violations")
            )
            parts.append(
                orphans.select(
                    F.lit(spec.name).alias("table_name"),
                    F.lit("foreign_key").alias("check"),
                    F.lit(ref.column).alias("column_name"),
                    "violations",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> None:
    """Raise :class:`ValidationError` if any constraint of ``specs`` is violated.

    The message names the table, the check and, for repeated keys, some of the
    offending values.  Only the few violating values reach the driver.
    """
    failed = [r for r in audit(tables, specs).where("violations > 0").collect()]
    if not failed:
        return
    lines = []
    for r in failed:
        line = f"{r.table_name}.{r.column_name}: {r.check} violated by {r.violations} row(s)"
        if r.check == "unique":
            sample = [x[0] for x in check_unique(tables[r.table_name], r.column_name).select(r.column_name).limit(5).collect()]
            line += f", repeated values include {sample}"
        lines.append(line)
    raise ValidationError("; ".join(lines))


def dependents(specs: Sequence[TableSpec], table: str) -> list[str]:
    """Tables that refer to ``table`` directly or through others, children first."""
    found: list[str] = []

    def visit(name: str) -> None:
        for spec in specs:
            if any(r.parent == name for r in spec.references) and spec.name not in found and spec.name != name:
                visit(spec.name)
                if spec.name not in found:
                    found.append(spec.name)

    visit(table)
    return found
