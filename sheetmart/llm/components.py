"""Connected components of a graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.common import staged


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, the smallest node that links reach, for every node with a link.

    Each pass ties the neighbours of a node to the smallest among them, first the larger
    neighbours, then the smaller ones, until all components are stars.  The passes grow with
    the logarithm of a component's size; links and nodes stay in distributed tables.  Null
    ends and links of a node to itself are left out.
    """
    stars = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    stars = staged(stars.where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("u > v").distinct())
    mark = _mark(stars)
    while mark[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = (
            both.join(least, "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
            .distinct()
        )
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = staged(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        before, mark = mark, _mark(stars)
        if mark == before:
            break
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _mark(stars: DataFrame) -> tuple:
    """Count and hash sum of the links: equal when a pass has changed nothing."""
    hashed = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(hashed)).first())
