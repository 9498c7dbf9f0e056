"""Key operators: label-to-id joins and dense id assignment.

Joins carry no broadcast hint.  Dimensions are normally small, and Spark's
adaptive execution turns a join into a broadcast join only after it has measured
the dimension at run time, so a dimension that grows large falls back to a
sort-merge join (with skew splitting) instead of overflowing executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.functions.text import strip_text
from sheetmart.operators.clean import q

# Upper bound on rows generated from one array in ``expand_counts``; a row that
# repeats more often is first split into chunks of this size, which are then
# spread over tasks before being expanded.
_CHUNK = 100_000

# Copies of a row within 2 ** 12 rows of one task stay together when rows are numbered.
_BLOCK_BITS = 12


def resolve_key(df: DataFrame, dim: DataFrame, on: str, dim_label: str, id_col: str, keep_label: bool = False) -> DataFrame:
    """Swap label column ``on`` for the dimension id; null and unknown labels drop the row."""
    right = dim.select(q(dim_label).alias("_label"), q(id_col).alias(id_col))
    out = df.join(right, q(on) == F.col("_label"), "inner").drop("_label")
    return out if keep_label else out.drop(on)


def resolve_keys(df: DataFrame, lookups: Sequence[tuple[str, DataFrame, str, str]], keep_labels: bool = False) -> DataFrame:
    """Resolve several labels at once: ``(column, dimension, dimension label, id column)``.

    A row must match every lookup to survive.
    """
    for on, dim, dim_label, id_col in lookups:
        df = resolve_key(df, dim, on, dim_label, id_col, keep_label=keep_labels)
    return df


def keep_existing(df: DataFrame, key_expr: Column, dim: DataFrame, dim_key: str) -> DataFrame:
    """Keep rows whose key exists in the dimension, adding no columns (a semi-join)."""
    right = dim.select(q(dim_key).alias("_key"))
    return df.join(right, key_expr == F.col("_key"), "left_semi")


def resolve_fanout(df: DataFrame, dim: DataFrame, on: str, dim_label: str, id_col: str) -> DataFrame:
    """Join on a non-unique label: one output row per matching dimension row."""
    right = dim.select(q(dim_label).alias("_label"), q(id_col).alias(id_col))
    return df.join(right, q(on) == F.col("_label"), "inner").drop("_label")


def expand_counts(df: DataFrame, count_col: str = "_count", copy_col: str | None = None) -> DataFrame:
    """Turn ``(row, count)`` back into ``count`` copies of each row.

    With ``copy_col`` each copy carries its number 1..count.  Counts above
    ``_CHUNK`` are expanded in two steps with a repartition between them, so one
    very frequent row is spread over many tasks instead of one.
    """
    cols = [c for c in df.columns if c != count_col]
    keep = [q(c) for c in cols]
    small = df.where(F.col(count_col) <= _CHUNK).select(
        *keep, F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int"))).alias("_copy")
    )
    chunks = (
        df.where(F.col(count_col) > _CHUNK)
        .select(
            *keep,
            F.col(count_col),
            F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / _CHUNK).cast("int"))).alias("_chunk"),
        )
        .repartition(F.xxhash64(*keep, F.col("_chunk")))
    )
    big = chunks.select(
        *keep,
        F.explode(
            F.sequence(
                (F.col("_chunk") * _CHUNK + 1).cast("int"),
                F.least(F.col(count_col), (F.col("_chunk") + 1) * _CHUNK).cast("int"),
            )
        ).alias("_copy"),
    )
    out = small.unionByName(big)
    return out.withColumnRenamed("_copy", copy_col) if copy_col else out.drop("_copy")


def assign_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str] | None,
    scratch: str,
    ranges: int | None = None,
) -> DataFrame:
    """Number rows 1..N in ascending ``order_by`` order (nulls last), densely.

    Remaining columns break ties, so distinct rows always get the same ids; the
    copies of a repeated row take consecutive ids.  Steps:

    1. the rows are written once below ``scratch``, each with the block of rows
       that it was written in;
    2. they are range-partitioned on the order and then the block, so that the
       copies of a very frequent row are spread over several ranges, sorted, and
       written again with their place in the range;
    3. each range's size gives its id offset (one small row per range reaches the
       driver, so the offsets are bounded by ``ranges``).

    The rows are shuffled once, and no step holds all rows, or all copies of a hot
    row, in one task.
    """
    spark = df.sparkSession
    n = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    cols = df.columns
    keep = [q(c) for c in cols]
    order_cols = list(order_by or cols)
    order_cols += [c for c in cols if c not in order_cols]
    order = [q(c).asc_nulls_last() for c in order_cols]
    # The upper bits are the task's number, the lower ones count its rows.
    place = F.monotonically_increasing_id()
    blocks = df.select(*keep, F.shiftright(place, _BLOCK_BITS).alias("_block"))
    blocks.write.mode("overwrite").parquet(f"{scratch}/rows")
    stored = spark.read.schema(blocks.schema).parquet(f"{scratch}/rows")
    ranged = stored.repartitionByRange(n, *order, q("_block")).sortWithinPartitions(*order).select(*keep, place.alias("_place"))
    ranged.write.mode("overwrite").parquet(f"{scratch}/ranges")
    fixed = spark.read.schema(ranged.schema).parquet(f"{scratch}/ranges")
    in_range = F.shiftright("_place", 33).cast("int")
    sizes = {r["_range"]: r["count"] for r in fixed.groupBy(in_range.alias("_range")).count().collect()}
    offsets, total = [], 0
    for i in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(i, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), in_range + 1) if offsets else F.lit(0)
    return fixed.select((offset + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).cast("long").alias(id_col), *keep)


def lookup_labels(df: DataFrame, source_col: str, label_col: str) -> DataFrame:
    """Distinct non-null, stripped, non-blank labels of one sheet column."""
    return (
        df.where(q(source_col).isNotNull())
        .select(strip_text(q(source_col).cast("string")).alias(label_col))
        .where(F.col(label_col) != F.lit(""))
        .distinct()
    )


def build_lookup(df: DataFrame, source_col: str, label_col: str, id_col: str, scratch: str) -> DataFrame:
    """Id-and-label table from one sheet column, ids 1..N in label order."""
    labels = lookup_labels(df, source_col, label_col)
    return assign_ids(labels, id_col, [label_col], scratch).select(id_col, label_col)
