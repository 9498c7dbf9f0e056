"""Removal of boilerplate: lines that many sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.common import small, staged

LINE = ["line_a", "line_b"]


def drop_boilerplate(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    sites: int = 10,
    band: float = 0.1,
) -> DataFrame:
    """``docs`` without the lines that stand on ``sites`` different sites or more.

    The first such line, by document id and position, stays, so that no content is lost from the
    whole.  Blank lines always stay, as they part paragraphs.  A HyperLogLog sketch for each other
    line estimates its sites; where the estimate is within ``band`` of the threshold, the exact
    number decides.  Nulls in ``site`` count as one site.  Null texts stay
    null, texts may become empty, and every row stays.  Rows with equal id and text are treated
    alike.
    """
    split = F.split(F.col(text), "\n", -1)
    rest = [c for c in docs.columns if c != text]
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest"),
        F.col(doc_id).alias("doc"),
        F.xxhash64(text).alias("version"),
        split.alias("lines"),
    )
    place = F.coalesce(F.col(site).cast("string"), F.lit("\0")).alias("site")
    lines = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("version"), place, F.posexplode(split).alias("at", "line"))
    lines = lines.where(F.col("line").rlike(r"[^\s\p{Z}]"))
    hashes = [F.xxhash64("line").alias(LINE[0]), F.xxhash64(F.lit(1), "line").alias(LINE[1])]
    lines = staged(lines.select("doc", "version", "site", "at", *hashes))

    spread = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(12))).alias("estimate")
    first = F.min(F.struct("doc", "version", "at")).alias("first")
    wide = staged(lines.groupBy(*LINE).agg(spread, first).where(F.col("estimate") >= sites * (1 - band)))
    unsure = F.col("estimate") <= sites * (1 + band)
    exact = lines.join(small(wide.where(unsure).select(*LINE)), LINE, "left_semi")
    exact = exact.groupBy(*LINE).agg(F.count_distinct("site").alias("exact")).where(F.col("exact") >= sites)
    shared = wide.where(~unsure).select(*LINE, "first").unionByName(wide.join(exact, LINE).select(*LINE, "first"))

    spare = lines.join(small(shared), LINE).where(~F.struct("doc", "version", "at").eqNullSafe(F.col("first")))
    drops = spare.groupBy(F.col("doc").alias("of"), F.col("version").alias("its")).agg(F.sort_array(F.collect_set("at")).alias("drops"))
    joined = keyed.join(drops, F.col("doc").eqNullSafe(F.col("of")) & (F.col("version") == F.col("its")), "left")
    # What stays are the runs of lines between one dropped line and the next.
    before = F.concat(F.array(F.lit(-1)), F.col("drops"))
    after = F.concat(F.col("drops"), F.array(F.size("lines")))
    kept = F.flatten(F.zip_with(before, after, lambda a, b: F.slice("lines", a + 2, b - a - 1)))
    cleaned = F.array_join(F.when(F.col("drops").isNull(), F.col("lines")).otherwise(kept), "\n")
    return joined.select(*[cleaned.alias(c) if c == text else F.col(f"rest.`{c}`") for c in docs.columns])
