"""Secrets in texts: known patterns, and strings that look drawn at random.

Two Markov models of characters, one of random strings and one of ordinary identifiers, score
each string of some length.  Only Spark's own functions touch the texts; the driver gets counts of
character pairs, of which there are at most 128 x 128 for each model.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.common import staged, unsigned_share
from sheetmart.llm.spans import find_spans, outside

KINDS = ("assign", "access", "hex")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Strings that may be secrets, and the identifiers, words and numbers that ordinary text has.
STRING = r"[A-Za-z0-9+/_=-]{12,}"
ORDINARY = r"[A-Za-z0-9][A-Za-z0-9+/_=-]*"
#: Shorter strings need as much evidence in all as one of this length, so more per character.
LONG = 20
#: What one pair can say for a random string, so that a few rare pairs don't outweigh a whole word.
MOST = 3.0
CODES = 128


def base_spans(text: Column) -> Column:
    """Spans of assigned values of 12 characters or more, access keys, and long hexadecimal strings."""
    always = lambda hit: F.lit(True)
    assigned = text.contains(":") | text.contains("=")
    return F.concat(
        find_spans(text, "assign", 0, ASSIGN, lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 1)) >= 12, needs=assigned),
        find_spans(text, "access", 1, ACCESS, always, needs=text.contains("AKIA")),
        find_spans(text, "hex", 2, HEX, always, needs=text.rlike(HEX)),
    )


def pair_codes(string: Column) -> Column:
    """A number below 128 x 128 for each pair of neighbouring ASCII characters."""
    at = lambda i: F.ascii(F.substring(string, i, F.lit(1)))
    places = F.when(F.length(string) > 1, F.sequence(F.lit(1), F.length(string) - 1))
    return F.transform(F.coalesce(places, F.expr("cast(array() as array<int>)")), lambda i: at(i) * CODES + at(i + 1))


def log_ratios(random: dict[int, int], ordinary: dict[int, int]) -> list[float]:
    """For each pair, how much likelier the second character follows the first in random strings.

    Rare pairs lean on an even choice among 64 characters, with the weight of one pair each for
    random strings and a hundredth for ordinary ones.  So a pair that neither has speaks for a random
    string if ordinary ones often go on otherwise, and says nothing if its first character is new.
    """
    ratios = [0.0] * (CODES * CODES)
    for first in range(CODES):
        row = range(first * CODES, (first + 1) * CODES)
        n = [sum(counts.get(pair, 0) for pair in row) for counts in (random, ordinary)]
        for pair in row:
            a = (random.get(pair, 0) + 1) / (n[0] + 64)
            b = (ordinary.get(pair, 0) + 0.01) / (n[1] + 0.64)
            ratios[pair] = min(math.log(a / b), MOST)
    return ratios


def identifiers(words: Column) -> Column:
    """For each word, the names that people make of it and the next one, in all usual styles."""

    def names(word: Column, i: Column) -> Column:
        following = F.coalesce(F.get(words, i + 1), F.lit(""))
        joined = [F.concat(word, F.lit(sign), following) for sign in "_-/="]
        camel = F.concat(F.initcap(word), F.initcap(following))
        return F.array(*joined, F.upper(joined[0]), camel, F.concat(F.lit("__"), word, F.lit("__")))

    return F.transform(words, names)


def find_secrets(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    sample: int = 5_000,
    least: float = 0.5,
    seed: int = 3,
) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` for every row: arrays of spans of secrets.

    ``base`` holds what the known patterns find.  ``added`` holds other strings of 12 characters
    or more whose log-likelihood ratio is ``least`` or more per character, in kind ``random``;
    those under 20 characters need as high a sum as one of 20.  The values in ``base`` of about
    ``sample`` documents that have any are the labelled random strings.  The ordinary ones are
    identifiers made of the shorter words and numbers outside of them, in about ``sample`` documents.
    A null text counts as empty; rows with equal ids keep a row each.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    more = find_spans(whole, "random", 3, STRING, lambda hit: hit.rlike("[A-Za-z0-9]"))
    found = docs.select(F.col(doc_id).alias("doc_id"), base_spans(whole).alias("base"), more.alias("more"))
    found = staged(found).withColumn("more", outside(F.col("more"), F.col("base")))

    rows = found.agg(F.count(F.lit(1)), F.count_if(F.size("base") > 0)).first()
    draw = unsigned_share(F.xxhash64(F.lit(seed), F.col("doc_id"), F.size("base")))
    secret = found.where(F.size("base") > 0).where(draw * rows[1] < sample).select(F.explode("base").alias("span"))
    value = F.regexp_extract("span.hit", "[A-Za-z0-9+/_.=-]+$", 0)
    draw = unsigned_share(F.xxhash64(F.lit(seed), F.col(doc_id), F.length(whole)))
    plain = F.regexp_replace(F.regexp_replace(whole, ASSIGN, " "), f"{ACCESS}|{HEX}|{STRING}", " ")
    words = docs.where(draw * rows[0] < sample).select(F.regexp_extract_all(plain, F.lit(ORDINARY), F.lit(0)).alias("words"))
    words = words.select(F.explode(identifiers(F.col("words"))).alias("names")).select(F.explode("names").alias("word"))
    table = log_ratios(_pairs(secret.select(value.alias("word"))), _pairs(words))
    ratios = F.expr(f"cast(split('{','.join(f'{x:.4f}' for x in table)}', ',') as array<double>)")

    def drawn(span: Column) -> Column:
        total = F.aggregate(pair_codes(span["hit"]), F.lit(0.0), lambda a, pair: a + F.get(ratios, pair))
        return total >= least * (F.greatest(F.length(span["hit"]), F.lit(LONG)) - 1)

    return found.select("doc_id", "base", F.filter("more", drawn).alias("added"))


def _pairs(words: DataFrame) -> dict[int, int]:
    pairs = words.select(F.explode(pair_codes(F.col("word"))).alias("pair"))
    return {r["pair"]: r["count"] for r in pairs.groupBy("pair").count().collect()}
