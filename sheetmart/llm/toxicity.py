"""Toxicity of texts whose insults may be disguised: restore the letters first, then score the words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.common import staged, text_slices, unsigned_share, with_struct

#: Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
#: Costs of the channel, as negative log-probabilities.
DISGUISED, REPEATED, BROKEN = 1.5, 0.7, 7.0
SEPARATORS = " .-_*"
#: Words with a sign or digit among or just behind their letters; letters one by one; letters three times in a row.
DISGUISE = re.compile(
    r"(?P<spaced>(?<![^\s.\-_*])(?:[a-z0-9@$!][ .\-_*]){2,}[a-z0-9@$!](?![^\s.,;:!?]))"
    r"|(?<!\S)(?=\S*[a-z])(?:\S*[0-9@$!|+(€]\S*[a-z]\S*|[a-z]{2,}[0-9@$]{1,2})(?!\S)"
    r"|(?<!\S)\S*?([a-z])\2\2\S*"
)
#: Classes of characters for the character model: blank, a to z, any other letter.
SYMBOLS = 28
BUCKETS = 1 << 20
#: An n-gram tells something only if chance explains it with a lower log-probability than this.
CHANCE = -14.0
GRAM = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for restoring text, and what its n-grams tell about toxicity."""

    #: log-probability of a character class after two others
    letters: np.ndarray
    #: evidence of each n-gram bucket, 0 for most
    evidence: np.ndarray
    #: logistic curve over a text's :func:`signs`, the last number being its offset
    curve: np.ndarray


FOLD = np.array([27 if c > 127 else c - 96 if 97 <= c <= 122 else c - 64 if 65 <= c <= 90 else 0 for c in range(256)], np.int64)


def count_letters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probabilities of a character after two others, counted over all texts.

    Each task sends one table of 28 cubed counts, and these are added up by Spark.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for _, data, _ in text_slices(batches, "text"):
            at = FOLD[data]
            total += np.bincount((at[:-2] * SYMBOLS + at[1:-1]) * SYMBOLS + at[2:], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["at", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(SYMBOLS**3)
    total[counted["at"].astype(int)] = counted["n"]
    total = total.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.5
    return np.log(total / total.sum(axis=2, keepdims=True))


def restore_span(span: str, letters: np.ndarray, spaced: bool) -> str:
    """The likeliest letters behind a disguised ``span`` in lower case.

    Every character is a column of a lattice: it may stand for itself, for a letter that it looks
    like, for nothing in a run of three or more or between single letters, or for a blank.  The
    path is the likeliest by the character model and the costs of the disguise.
    """
    paths = {(0, 0): (0.0, None)}  # the last two classes: cost, and the path as a linked list
    for i, char in enumerate(span):
        options = [(char, 0.0)] if char.isalpha() else [(letter, DISGUISED) for letter in LOOKALIKES.get(char, "")]
        skip = None
        if spaced and char in SEPARATORS:
            options, skip = [], 0.0
        elif not char.isalpha():
            options.append((" ", BROKEN if char in LOOKALIKES else 0.0))
        elif span[max(i - 2, 0) : i] == 2 * char or (span[i - 1 : i] == char == span[i + 1 : i + 2]):
            skip = REPEATED
        found: dict = {}
        for (a, b), (cost, path) in paths.items():
            if skip is not None and cost + skip < found.get((a, b), (np.inf,))[0]:
                found[a, b] = (cost + skip, path)
            for letter, price in options:
                c = ord(letter) - 96 if "a" <= letter <= "z" else 0 if letter == " " else 27
                total = cost + price - letters[a][b][c]
                if total < found.get((b, c), (np.inf,))[0]:
                    found[b, c] = (total, (path, letter))
        paths = found
    _, path = min(((cost - letters[a][b][0], path) for (a, b), (cost, path) in paths.items()), key=lambda p: p[0])
    out = []
    while path:
        path, letter = path
        out.append(letter)
    return "".join(reversed(out))


def restore(text: str, letters: list, known: dict) -> str:
    """``text`` in lower case with its disguised words restored; ``known`` remembers short ones."""

    def plain(match: re.Match) -> str:
        span = match[0]
        if span not in known:
            found = restore_span(span, letters, match["spaced"] is not None)
            if len(span) > 40:
                return found
            if len(known) >= 100_000:
                known.clear()
            known[span] = found
        return known[span]

    return DISGUISE.sub(plain, text.lower())


def _restored(batches: Iterable[pa.RecordBatch], letters: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row slices, their restored texts' n-gram buckets, and n + 1 offsets; bucket 0 means none."""
    table, known = letters.tolist(), {}
    column = lambda rows: rows.column(rows.schema.get_field_index("text")).to_pylist()
    for rows, _, _ in text_slices(batches, "text"):
        texts = pa.RecordBatch.from_arrays([pa.array([restore(t or "", table, known) for t in column(rows)], pa.string())], ["text"])
        data, ends = _joined(texts)
        folded = FOLD[data] + np.where(data > 127, data, 0)
        folded = np.concatenate((folded, np.zeros(GRAM - 1, np.int64))).astype(np.uint64)
        grams = np.zeros(len(data), np.uint64)
        for i in range(GRAM):
            grams = grams << np.uint64(9) | folded[i : i + len(data)]
        found = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        found[folded[: len(data)] + folded[2 : len(data) + 2] == 0] = 0
        for i in range(1, GRAM):  # n-grams that would reach into the next text
            found[np.maximum(ends[1:][ends[1:] > ends[:-1]] - i, 0)] = 0
        yield rows, found, ends


def _joined(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each with a blank before and some after, and n + 1 offsets."""
    parts = [b" " + t.encode() + b" " * GRAM for t in texts.column(0).to_pylist()]
    ends = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int64)
    return np.frombuffer(b"".join(parts), np.uint8), ends


def train(
    docs: DataFrame,
    labels: DataFrame,
    letters: np.ndarray,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    per_class: int = 20_000,
    seed: int = 13,
) -> ToxicityModel:
    """Learns from about ``per_class`` whole texts of each label 0 and 1, restored first.

    ``labels`` has ``doc_id`` and ``toxic``.  The sample is drawn by a hash of the id, before any
    text is read, so it is small enough to broadcast.  Two thirds of it tell which n-grams stand in
    more toxic texts than chance would put there; the last third gives the curve from their evidence
    to a probability.  Rows with a null id, label or text teach nothing, an id with both labels
    counts as toxic, and an id with several texts gives one.  Without both labels every score is the
    share of toxic ones, a tenth if there are none at all.
    """
    known = labels.where(F.col(toxic).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id"))
    known = known.agg(F.max(toxic).cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = {label: min(1, per_class / size) for label, size in sizes.items()}
    prior = np.log((sizes.get(1, 0) + 0.1) / (sizes.get(0, 0) + 0.9))
    plain = ToxicityModel(letters, np.zeros(BUCKETS), np.array([0, 0, prior]))
    if len(sizes) < 2:
        return plain
    rate = F.when(F.col("toxic") == 1, F.lit(float(share[1]))).otherwise(F.lit(float(share[0])))
    drawn = F.broadcast(known.where(unsigned_share(F.xxhash64(F.lit(seed), "id")) < rate))
    texts = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sample = texts.join(drawn, "id").groupBy("id", "toxic").agg(F.min("text").alias("text"))
    sample = staged(sample.select("text", "toxic", F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.lit(3)).alias("part")))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for part, grams, ends in _restored(batches, letters):
            for label, a, b in zip(part.column(1).to_pylist(), ends[:-1], ends[1:], strict=True):
                totals[label, np.unique(grams[a:b])] += 1
        some = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[0, some]), pa.array(totals[1, some])], ["at", "clean", "bad"])

    learned = sample.where("part < 2")
    counted = learned.mapInArrow(count, "at long, clean long, bad long").groupBy("at").agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad"))
    counted = counted.where("bad > 2").toPandas()
    seen = {r["toxic"]: r["count"] for r in learned.groupBy("toxic").count().collect()}
    bad, clean, texts = counted["bad"].to_numpy(float), counted["clean"].to_numpy(float), np.array([seen.get(0, 0), seen.get(1, 0)]) + 1.0
    odds = np.log((bad + 0.5) / texts[1]) - np.log((clean + 0.5) / texts[0])
    # A bound on how likely chance alone puts that many of an n-gram's texts among the toxic ones.
    base, among = texts[1] / texts.sum(), bad / (bad + clean)
    chance = -(bad * np.log(among / base) + clean * np.log(np.maximum(1 - among, 1e-9) / (1 - base)))
    evidence = np.zeros(BUCKETS)
    evidence[counted["at"].astype(int)] = np.where((odds > 0) & (chance < CHANCE), odds, 0)
    evidence[0] = 0

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, grams, ends in _restored(batches, letters):
            yield pa.RecordBatch.from_arrays([part.column(1), *map(pa.array, signs(evidence, grams, ends).T)], ["toxic", "all", "word"])

    held = sample.where("part = 2").mapInArrow(weigh, "toxic int, all double, word double").toPandas()
    if held["toxic"].nunique() < 2:
        return plain
    curve = _fit(held[["all", "word"]].to_numpy(), held["toxic"].to_numpy(float), held["toxic"].map(share).to_numpy(float))
    return ToxicityModel(letters, evidence, curve)


def signs(evidence: np.ndarray, grams: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per text the evidence of all its n-grams and that of its worst word, both as logarithms."""
    if len(ends) < 2:
        return np.zeros((0, 2))
    found = evidence[grams]
    running = np.concatenate((np.zeros(GRAM), np.cumsum(found)))
    word = np.maximum(running[GRAM:] - running[:-GRAM], 0)
    return np.log1p(np.stack([np.add.reduceat(found, ends[:-1]), np.maximum.reduceat(word, ends[:-1])], axis=1))


def _fit(x: np.ndarray, y: np.ndarray, drawn: np.ndarray, passes: int = 50) -> np.ndarray:
    """A logistic curve, lightly held back, for rows drawn at different rates."""
    columns, weight = np.column_stack([x, np.ones(len(x))]), 1 / drawn
    at = np.zeros(columns.shape[1])
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(columns @ at, -30, 30)))
        slope = columns.T @ (weight * (y - p)) - 0.1 * at
        at = at + np.linalg.solve((columns * (weight * p * (1 - p))[:, None]).T @ columns + 0.1 * np.eye(len(at)), slope)
    return at


def score(docs: DataFrame, model: ToxicityModel, *, text: str = "text", name: str = "toxicity", least: float = 0.3) -> DataFrame:
    """``docs`` with a struct ``name``: ``score`` from 0 to 1, higher for likelier toxic, and ``predicted``.

    ``predicted`` is 1 for scores of ``least`` or more.  A null text counts as empty.  A column that
    is called ``name`` already is replaced.
    """
    packed = docs.select(F.struct(*[F.col(f"`{f.name}`") for f in docs.schema]).alias("row"), F.col(text).alias("text"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, grams, ends in _restored(batches, model.letters):
            found = signs(model.evidence, grams, ends) @ model.curve[:-1] + model.curve[-1]
            found = 1 / (1 + np.exp(-np.clip(found, -30, 30)))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found), pa.array((found >= least).astype(np.int32))], ["row", "score", "predicted"])

    row = packed.schema["row"].dataType.simpleString()
    return with_struct(packed.mapInArrow(work, f"row {row}, score double, predicted int"), name, ["score", "predicted"])
