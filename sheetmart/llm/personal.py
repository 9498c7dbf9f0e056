"""Personal data in texts: patterns, word lists and context vote, and their votes train a classifier.

Only Spark's own functions touch texts and spans.  What reaches the driver is counts: one row for
each combination of votes, and one for each value of a feature.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.common import staged
from sheetmart.llm.spans import find_spans, outside

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and the look behind find the same matches as the plain forms, in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

#: Spelled-out addresses such as ``jo (at) mail (dot) org``, and phone numbers without a plus sign.
SPELLED_EMAIL = r"[A-Za-z0-9._%+-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]{1,63}){1,8}"
LOCAL_PHONE = r"(?<![0-9A-Za-z+.,-])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,5}){2,5}(?![0-9A-Za-z])"
#: Phone numbers in one or two groups of any length.  The pattern itself asks for 10 digits, so that
#: a short number before a phone number isn't taken for its first group.
_TWO_GROUPS = "|".join(rf"\(?[0-9]{{{n}}}(?:\)?[\x20./-]|\))[0-9]{{{10 - n},{15 - n}}}" for n in range(1, 10))
LOCAL_PHONE += rf"|(?<![0-9A-Za-z+.,-])(?:{_TWO_GROUPS}|[0-9]{{10,15}}(?:[./-][0-9]{{1,5}})?)(?![0-9A-Za-z])"

#: Order numbers have this form as well, so a word against one decides.
FEW_GROUPS = r"^\(?[0-9]+\)?[\x20./-]?[0-9]+$"

#: Strict forms, listed endings and numbers, and words before a span that speak for or against it.
FORMS = {
    "email": r"^[A-Za-z0-9][^@(\[]*(?:@|\x20?[(\[]at[)\]]\x20?).*[A-Za-z]{2,}$",
    "ip": r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$",
    "card": r"^[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{2,7}$",
    "phone": r"^(?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{2,4}\)?[\x20./-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}$",
}
LISTS = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|eu|uk|us|ca|de|at|ch|fr|es|it|nl|be|pl|br|mx|in|jp|au)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|22[4-9]|2[3-5])",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?0[1-9]|\(?[2-9][0-9]{2}\)?[\x20.-]|[2-9][0-9]{2}[2-9][0-9]{6}$)",
}
FOR = r"(?i)\b(?:e-?mail|mail|write|contact|call|phone|tel|telephone|mobile|cell|fax|card|visa|credit|ip|address|host|kontakt|anruf|telefon|karte|correo|llame|tel[eé]fono|tarjeta|appelez|t[eé]l[eé]phone|carte)\b"
AGAINST = r"(?i)\b(?:order|invoice|version|isbn|issn|serial|part|ticket|page|section|chapter|model|code|rev|date|bestellung|rechnung|factura|pedido|commande|facture)\b"


def _digits(hit: Column) -> Column:
    return F.length(F.regexp_replace(hit, "[^0-9]", ""))


def _luhn(hit: Column) -> Column:
    """Whether a card's digits, every second from the right doubled, sum to a multiple of ten."""
    digits = F.split(F.reverse(F.regexp_replace(hit, "[^0-9]", "")), "")
    valued = F.transform(digits, lambda d, i: F.coalesce(F.try_to_number(d, F.lit("9")).cast("int"), F.lit(0)) * (i % 2 + 1))
    total = F.aggregate(valued, F.lit(0), lambda a, v: a + F.when(v > 9, v - 9).otherwise(v))
    return total % 10 == 0


def base_spans(text: Column, context: int = 0) -> Column:
    """Spans that the four plain patterns and their checks find."""
    always = lambda hit: F.lit(True)
    digit = text.rlike("[0-9]")
    found = (
        find_spans(text, "email", 0, EMAIL, always, context, text.contains("@")),
        find_spans(text, "ip", 1, IP, lambda hit: hit.rlike(IP_PARTS), context, digit),
        find_spans(text, "card", 2, CARD, lambda hit: _digits(hit).between(14, 19) & _luhn(hit), context, digit),
        find_spans(text, "phone", 3, PHONE, lambda hit: _digits(hit).between(10, 15), context, text.contains("+")),
    )
    return F.concat(*found)


def _more_spans(text: Column, context: int) -> Column:
    always = lambda hit: F.lit(True)
    return F.concat(
        find_spans(text, "email", 0, SPELLED_EMAIL, always, context, text.contains("at)") | text.contains("at]")),
        find_spans(text, "phone", 3, LOCAL_PHONE, lambda hit: _digits(hit).between(10, 15), context, text.rlike("[0-9]")),
    )


def _by_kind(span: Column, patterns: dict[str, str]) -> Column:
    """1 where the span's text has its kind's pattern, else -1."""
    has = F.lit(False)
    for kind, pattern in patterns.items():
        has = F.when(span["kind"] == kind, span["hit"].rlike(pattern)).otherwise(has)
    return F.when(has, 1).otherwise(-1)


def votes(span: Column) -> Column:
    """The labelers' votes on a span, 1 for, -1 against and 0 for none: form, list, context.

    Of the words before a span, the nearest that speaks for or against it counts.
    """
    context = F.when(span["before"].rlike(f"{AGAINST}(?s:(?!.*{FOR}))"), -1).when(span["before"].rlike(FOR), 1).otherwise(0)
    return F.array(_by_kind(span, FORMS), _by_kind(span, LISTS), context)


def features(span: Column) -> Column:
    """Values that describe a span, each of few possible ones: digits, letters, marks, words before."""
    marks = F.array_join(F.array_sort(F.array_distinct(F.split(F.regexp_replace(span["hit"], r"[A-Za-z0-9]", ""), ""))), "")
    named = {
        "digits": F.least(_digits(span["hit"]), F.lit(20)),
        "length": F.least(F.floor(F.length(span["hit"]) / 4), F.lit(16)),
        "marks": F.left(marks, F.lit(4)),
        "votes": F.array_join(votes(span).cast("array<string>"), "/"),
    }
    return F.array(*[F.concat_ws("|", span["kind"], F.lit(name), value) for name, value in named.items()])


def reliabilities(counts: dict[tuple[str, tuple[int, ...]], int], rounds: int = 30) -> dict[tuple[str, tuple[int, ...]], float]:
    """The chance that spans with given kind and votes are personal data, by expectation-maximisation.

    Each labeler has a chance for each vote on true and on false spans, and each kind a share of
    true ones.  They start from the mean vote and are fitted to ``counts`` in turn.
    """
    chance = {key: min(max(0.5 + 0.4 * sum(key[1]) / max(len(key[1]), 1), 0.05), 0.95) for key in counts}
    for _ in range(rounds):
        share: dict = defaultdict(lambda: [1.0, 1.0])
        voted: dict = defaultdict(lambda: [0.5, 0.5])
        all_of: dict = defaultdict(lambda: [1.5, 1.5])
        for (kind, vote), n in counts.items():
            p = chance[kind, vote]
            for true, weight in enumerate((n * (1 - p), n * p)):
                share[kind][true] += weight
                for labeler, v in enumerate(vote):
                    voted[labeler, v][true] += weight
                    all_of[labeler][true] += weight
        for kind, vote in counts:
            odds = math.log(share[kind][1] / share[kind][0])
            for labeler, v in enumerate(vote):
                false, true = (voted[labeler, v][i] / all_of[labeler][i] for i in (0, 1))
                odds += math.log(true / false)
            chance[kind, vote] = 1 / (1 + math.exp(-max(min(odds, 30), -30)))
    return chance


def find_personal_data(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", least: float = 0.9, context: int = 40
) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` for every row: arrays of spans of personal data.

    ``base`` holds what the plain patterns find: email and IP addresses, payment cards that pass
    their checksum, and phone numbers with a plus sign.  Spelled-out email addresses and phone
    numbers without a plus sign are candidates.  On all these spans, strict forms, word lists and
    the words before vote; expectation-maximisation estimates how reliable each vote is, over all
    documents; the resulting chances train a naive Bayes classifier of spans, and candidates with
    a chance of ``least`` are ``added``.  A null text counts as empty; rows with equal ids keep
    a row each.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.col(doc_id).alias("doc_id"), base_spans(whole, context).alias("base"), _more_spans(whole, context).alias("more"))
    found = staged(found).withColumn("more", outside(F.col("more"), F.col("base")))
    weights, prior = _train(found)
    if not weights:
        return found.select("doc_id", "base", F.slice("more", 1, 0).alias("added"))
    table = F.map_from_arrays(F.array(*map(F.lit, weights)), F.array(*map(F.lit, weights.values())))

    def sure(span: Column) -> Column:
        odds = F.aggregate(features(span), F.lit(prior), lambda a, f: a + F.coalesce(F.try_element_at(table, f), F.lit(0.0)))
        denied = span["hit"].rlike(FEW_GROUPS) & (votes(span)[2] == -1)
        return (odds >= math.log(least / (1 - least))) & ~denied

    return found.select("doc_id", "base", F.filter("more", sure).alias("added"))


def _train(found: DataFrame) -> tuple[dict[str, float], float]:
    """Log-odds of each feature value and of all spans; no more rows than values reach the driver."""
    spans = found.select(F.explode(F.concat("base", "more")).alias("span"))
    spans = spans.select(F.col("span.kind").alias("kind"), votes(F.col("span")).alias("votes"), features(F.col("span")).alias("features"))
    counts = {(r["kind"], tuple(r["votes"])): r["count"] for r in spans.groupBy("kind", "votes").count().collect()}
    if not counts:
        return {}, 0.0
    chance = reliabilities(counts)
    total = [sum(n * (p if true else 1 - p) for n, p in ((counts[k], chance[k]) for k in counts)) + 1 for true in (0, 1)]
    seen: dict = defaultdict(lambda: [0.5, 0.5])
    for row in spans.select("kind", "votes", F.explode("features").alias("feature")).groupBy("kind", "votes", "feature").count().collect():
        p = chance[row["kind"], tuple(row["votes"])]
        seen[row["feature"]][1] += row["count"] * p
        seen[row["feature"]][0] += row["count"] * (1 - p)
    weights = {f: math.log(true / total[1]) - math.log(false / total[0]) for f, (false, true) in seen.items()}
    return weights, math.log(total[1] / total[0])
