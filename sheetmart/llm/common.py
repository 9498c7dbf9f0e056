"""Helpers that several operators share: staging, text bytes in Arrow batches, bounded groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sheetmart.sources.tables import scratch_root

#: A word is a run of characters other than space and the controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
#: Rows up to which a counted table may be broadcast.
BROADCAST_ROWS = 100_000


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    The copy outlives lost executors, and what follows doesn't repeat the work before it.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame) -> DataFrame:
    """A staged ``df``, marked for broadcast when its counted rows are few, else as it is."""
    df = staged(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def with_struct(rows: DataFrame, name: str, fields: Sequence[str]) -> DataFrame:
    """Unpacks the struct ``row`` and puts ``fields`` in a struct ``name``, in place of one in ``row``."""
    kept = [f"row.`{c}`" for c in rows.select("row.*").columns if c.lower() != name.lower()]
    return rows.select(*kept, F.struct(*fields).alias(name))


def unsigned_share(hashed: Column) -> Column:
    """A 64-bit hash as a double from 0 up to, not including, 1."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


@F.pandas_udf(BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """Texts, none of them null, compressed for a shuffle, which packs them less well itself."""
    press = zstandard.ZstdCompressor(level=3).compress
    return texts.map(lambda text: press(text.encode()))


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = 1 << 21
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row slices of about ``limit`` text bytes: the rows, their UTF-8 bytes, and n + 1 offsets.

    A longer text makes a slice of its own; a null text counts as empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            stop = int(np.searchsorted(ends, ends[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), len(texts))
            yield (
                batch.slice(start, stop - start),
                data[ends[start] : ends[stop]],
                ends[start : stop + 1] - ends[start],
            )
            start = stop


def meeting_blocks(df: DataFrame, keys: Sequence[str], item: str, size: int) -> DataFrame:
    """Deals the members of each group into blocks, so that any two members share one block.

    A group of up to ``size`` rows is one block.  A larger one is cut by the hash of ``item``
    into parts of about that many rows, and each pair of parts makes a block; no task then
    holds the whole group.  Groups of one row are left out.  Adds ``block`` (a struct that
    names the block) and ``part`` (0 or 1): pairs are to be compared across parts where a
    block has both, else within the one.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / size).cast("int")
    own = F.pmod(F.xxhash64(F.lit("part"), F.col(item)), F.col("parts")).cast("int")
    return (
        df.join(counts, list(keys))
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn(
            "block",
            F.struct(
                *keys,
                F.least("own", "other").alias("low"),
                F.greatest("own", "other").alias("high"),
            ),
        )
        .withColumn("part", (F.col("own") > F.col("other")).cast("int"))
        .drop("members", "parts", "own", "other", *keys)
    )


def by_block(df: DataFrame) -> DataFrame:
    """Rows of a block side by side in one partition, under the block's hash ``block_key``."""
    keyed = df.withColumn("block_key", F.xxhash64("block")).drop("block")
    return keyed.repartition("block_key").sortWithinPartitions("block_key")


def runs(batches: Iterable[pa.RecordBatch], key: str = "block_key") -> Iterator[pa.Table]:
    """The runs of equal ``key`` in sorted batches, also where a run crosses batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held:
            last = held[-1].column(held[-1].schema.get_field_index(key))[-1].as_py()
            if last != keys[0]:
                yield pa.Table.from_batches(held)
                held = []
        start = 0
        for cut in cuts.tolist():
            held.append(batch.slice(start, cut - start))
            yield pa.Table.from_batches(held)
            held, start = [], cut
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
