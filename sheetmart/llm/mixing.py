"""Mixing sources to target weights by repeating and dropping whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.llm.common import WORD, small, unsigned_share


def mix_sources(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    name: str = "mix",
) -> DataFrame:
    """The rows of ``docs`` with a struct column ``name`` that says how often the mix takes each.

    A document's size is its number of words, none for a null text.  Sources, by code point
    with null last, get ``weights`` in turn and share ``share`` times all words.  A target
    stops at ``most`` times its source's words, and the excess goes to the others by weight.
    The repetition rate of a source is its target over its words: each document is taken
    floor(rate) times, and once more when a hash of ``seed``, its id and its text, read as a
    number from 0 to 1, lies under the fraction.  A rerun therefore takes the same copies, and
    equal rows are taken equally.  The struct has ``size``, ``source_size``, ``target`` and
    ``copies``, and replaces a column of the same name; an empty table gives an empty one.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    totals = docs.groupBy(F.col(source).alias("src")).agg(F.sum(size).alias("source_size"))
    targets = small(_targets(totals, weights, share, most))
    draw = unsigned_share(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)))
    rate = F.when(F.col("t.source_size") > 0, F.col("t.target") / F.col("t.source_size"))
    rate = F.least(F.coalesce(rate, F.lit(0.0)), F.lit(float(most)))
    copies = (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).alias("copies")
    mix = F.struct(size.alias("size"), F.col("t.source_size"), F.col("t.target"), copies)
    joined = docs.alias("d").join(targets.alias("t"), F.col(f"d.{source}").eqNullSafe(F.col("t.src")))
    return joined.select(*[f"d.`{c}`" for c in docs.columns if c.lower() != name.lower()], mix.alias(name))


def _targets(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source with its target.

    Sources fill up like vessels of width ``weight`` and height cap / weight.  Ordered by height,
    the level that each would see if all lower ones were full is highest at the true level.
    The windows hold one row per source, not per document.
    """
    turn = F.row_number().over(Window.orderBy(F.col("src").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    rows = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("src"))
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words = F.sum("source_size").over(everything) * float(share)
    rows = rows.withColumn("level", (words - full) / open_weight)
    level = F.max("level").over(everything)
    return rows.select("src", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def take_copies(mixed: DataFrame, name: str = "mix") -> DataFrame:
    """The documents of the mix itself: every row of :func:`mix_sources` as often as it is taken."""
    times = F.array_repeat(F.lit(1), F.col(f"{name}.copies").cast("int"))
    return mixed.withColumn(name, F.explode(times)).drop(name)
