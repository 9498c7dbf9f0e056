"""Pattern matches as spans of code points, in Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,hit:string,before:string>"
#: Growing an array copies it, so long ones grow by blocks of this many items.
BLOCK = 256


def blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items, the last one shorter; an empty one gives one block."""
    cut = lambda whole: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(whole) - 1, F.lit(0)), F.lit(BLOCK)), lambda i: F.slice(whole, i + 1, F.lit(BLOCK))
    )
    return F.get(F.transform(F.array(items), cut), F.lit(0))  # this way the items are worked out once


def find_spans(
    text: Column,
    kind: str,
    rank: int,
    pattern: str,
    keep: Callable[[Column], Column],
    context: int = 0,
    needs: Column | None = None,
) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` that pass ``keep``, as an array of spans.

    ``start`` and ``end`` count code points, the end exclusive; ``hit`` is the matched text and
    ``before`` up to ``context`` characters between it and the match before.  Spans sort by
    start, then ``rank``.  ``needs`` is true of every text with a match and cheaper to test.  A
    match must not be empty.  The text between matches and the matches
    themselves give the positions in one walk along both.
    """
    if needs is not None:
        text = F.when(needs, text).otherwise("")
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")),
    )
    none = F.expr(f"cast(array() as array<{SPAN}>)").alias("spans")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            part["hit"].alias("hit"),
            F.right(part["gap"], F.lit(context)).alias("before"),
        )
        good = part["hit"].isNotNull() & keep(part["hit"])
        spans = F.when(good, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def walk(done: Column, block: Column) -> Column:
        grown = lambda now: F.struct(now["at"].alias("at"), F.array_append(done["blocks"], now["spans"]).alias("blocks"))
        return F.aggregate(block, F.struct(done["at"].alias("at"), none), step, grown)

    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<array<{SPAN}>>)").alias("blocks"))
    return F.aggregate(blocks(parts), start, walk, lambda done: F.flatten(done["blocks"]))


def outside(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``; each block of them looks only at those it reaches."""

    def kept(block: Column) -> Column:
        first, last = F.array_min(block["start"]), F.array_max(block["end"])
        reach = F.transform(F.array(F.struct(first.alias("start"), last.alias("end"))), lambda r: F.filter(others, lambda o: _overlap(o, r)))
        free = lambda near: F.filter(block, lambda s: ~F.exists(near, lambda o: _overlap(s, o)))
        return F.get(F.transform(reach, free), F.lit(0))

    return F.flatten(F.transform(blocks(spans), kept))


def _overlap(one: Column, other: Column) -> Column:
    return (one["start"] < other["end"]) & (other["start"] < one["end"])


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas, by start and then kind."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counted(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """A column ``n_{kind}`` for each kind: how many of the spans are of it."""

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [count(kind) for kind in kinds]
