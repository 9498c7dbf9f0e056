"""The row after each row of a large table, without putting the table in one task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, by: str, column: str, name: str) -> DataFrame:
    """``rows`` with ``name``: what ``column`` holds in the next row by ``by``, a whole number.

    The last row gets the value of the first.  Nulls in ``by`` come first; rows equal in ``by``
    follow each other by a hash of ``column``.  Rows are dealt into ranges of ``by``, four times as
    many as shuffle partitions, and the first row of each range is also sent to the range before it.
    """
    spark = rows.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(by).cast("long"), F.lit(-(1 << 63)))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = rows.select(F.percentile_approx(order, shares, 100 * ranges)).first()[0] or []
    starts = np.unique(np.array(cuts, np.int64))

    def deal(bounds: np.ndarray):
        @F.pandas_udf("long")
        def range_of(key: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(bounds, key.to_numpy(np.int64), "right"))

        return range_of(order)

    least = rows.groupBy(deal(starts).alias("range")).agg(F.min(order).alias("least"))
    starts = np.sort(np.array([r["least"] for r in least.collect()], np.int64))

    @F.pandas_udf("array<long>")
    def ranges_of(key: pd.Series) -> pd.Series:
        keys = key.to_numpy(np.int64)
        own = np.searchsorted(starts, keys, "right") - 1
        return pd.Series([[i, (i - 1) % len(starts)] if first else [i] for i, first in zip(own.tolist(), starts[own] == keys, strict=True)])

    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), order.alias("key"))
    dealt = packed.withColumn("ranges", ranges_of("key")).select("row", "key", F.posexplode("ranges").alias("guest", "range"))
    value = F.col(f"row.`{column}`")
    window = Window.partitionBy("range").orderBy("guest", "key", F.xxhash64(value))
    found = dealt.withColumn("next", F.lead(F.struct(value.alias("value"))).over(window))
    return found.where("guest = 0").select("row.*", F.col("next.value").alias(name))
