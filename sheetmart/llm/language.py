"""Language identification with error-correcting output codes over byte n-grams."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.common import text_slices, unsigned_share, with_struct

BUCKETS = 1 << 15
#: Lower case for A-Z, one blank for all other ASCII characters that aren't letters.
FOLD = np.array([c if c > 127 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)], np.uint32)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Codewords of the languages and one linear n-gram classifier for each of their bits."""

    languages: list[str]
    #: languages x bits, -1 or 1
    code: np.ndarray
    #: (buckets + 1) x bits: log-odds of a bit given an n-gram; the last row, for no n-gram, is 0
    odds: np.ndarray
    #: languages x bits: how far a bit's classifier is trusted for a language; rows sum to 1
    trust: np.ndarray


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` codewords of -1 and 1, far apart in many bits.

    Up to five languages use every split of them in two.  More use the random code with the
    largest least distance of 200, with ten bits for each doubling of ``n``.
    """
    if n < 2:
        return np.zeros((n, 0), np.int8)
    if n <= 5:
        splits = [s for s in itertools.product((1, -1), repeat=n) if s[0] == 1 and -1 in s]
        return np.array(splits, np.int8).T
    draw, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = draw.choice(np.array([-1, 1], np.int8), (n, int(np.ceil(10 * np.log2(n)))))
        code = code[:, np.abs(code.sum(axis=0, dtype=int)) < n]
        products = code.astype(int) @ code.T.astype(int)
        np.fill_diagonal(products, -code.shape[1])
        least = (code.shape[1] - products.max()) / 2
        if least > apart:
            best, apart = code, least
    return best


def _ngrams(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes from each byte on; ``BUCKETS`` where they leave the text."""
    folded = np.concatenate((FOLD[data], np.full(2, 32, np.uint32)))
    grams = folded[:-2] | folded[1:-1] << 8 | folded[2:] << 16
    found = (grams * np.uint32(2654435761) >> np.uint32(17)).astype(np.int64)
    found[grams == 0x202020] = BUCKETS
    last = ends[1:][ends[1:] > ends[:-1]]
    found[last - 1] = BUCKETS
    found[np.maximum(last - 2, 0)] = BUCKETS
    return found


def sample_labelled(docs: DataFrame, lang: str, per_language: int, seed: int = 5) -> DataFrame:
    """About ``per_language`` different texts of each non-null ``lang``, chosen by a hash of the text.

    More than ``MOST_LANGUAGES`` different ones are an error.
    """
    labelled = docs.where(F.col(lang).isNotNull())
    texts = labelled.select(F.col(lang).alias("its_lang"), F.xxhash64("text").alias("hash")).distinct()
    counts = texts.groupBy("its_lang").agg(F.count(F.lit(1)).alias("rows_of_lang"))
    if counts.limit(MOST_LANGUAGES + 1).count() > MOST_LANGUAGES:
        raise ValueError(f"column {lang!r} has more than {MOST_LANGUAGES} languages, too many to learn")
    rate = F.lit(float(per_language)) / F.col("rows_of_lang")
    joined = labelled.join(F.broadcast(counts), F.col(lang) == F.col("its_lang"))
    return joined.where(unsigned_share(F.xxhash64(F.lit(seed), "text")) < rate).drop("its_lang", "rows_of_lang").distinct()


#: A learned model holds a table for each language on the driver.
MOST_LANGUAGES = 1000


def train(docs: DataFrame, *, text: str = "text", lang: str = "lang", per_language: int = 2000) -> LanguageModel:
    """Learns from a sample of about ``per_language`` whole texts of each language.

    Executors count the n-grams of the sample; the driver gets one count for each language and
    bucket.  A second pass measures how often each bit comes out right for each language.  Null
    texts and null languages teach nothing, and a language whose texts have no letter is not learned;
    without any labelled text the model knows no language.  Repeated texts count once.
    """
    docs = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    sample = sample_labelled(docs.where("text is not null"), "lang", per_language)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for rows, data, ends in text_slices(batches, "text"):
            grams = _ngrams(data, ends)
            for name, a, b in zip(rows.column(1).to_pylist(), ends[:-1], ends[1:], strict=True):
                total = totals.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                np.add.at(total, grams[a:b], 1)
        for name, total in totals.items():
            at = np.flatnonzero(total[:BUCKETS])
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["lang", "bucket", "n"])

    counted = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    languages = sorted(found["lang"].unique(), key=lambda name: name.encode())
    code = codewords(len(languages))
    counts = np.zeros((len(languages), BUCKETS))
    counts[found["lang"].map({name: i for i, name in enumerate(languages)}).astype(int), found["bucket"].astype(int)] = found["n"]
    shares = (counts + 0.05) / (counts + 0.05).sum(axis=1, keepdims=True)
    odds = np.zeros((BUCKETS + 1, code.shape[1]), np.float32)
    for bit, signs in enumerate(code.T):
        odds[:BUCKETS, bit] = np.log(shares[signs > 0].mean(axis=0) / shares[signs < 0].mean(axis=0))
    model = LanguageModel(languages, code, odds, np.full(code.shape, 1 / max(code.shape[1], 1)))
    return model if code.shape[1] == 0 else _with_trust(model, sample)


def _with_trust(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    number = {name: i for i, name in enumerate(model.languages)}

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_slices(batches, "text"):
            truth = model.code[[number[name] for name in rows.column(1).to_pylist()]]
            right = (_bits(model, data, ends) * truth > 0).astype(np.int64)
            columns = [rows.column(1), pa.array(right.tolist(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "right"])

    checked = sample.where(F.col("lang").isin(model.languages)).mapInArrow(check, "lang string, right array<long>")
    rates = checked.groupBy("lang").agg(F.array(*[F.avg(F.col("right")[i]) for i in range(model.code.shape[1])]).alias("rates"))
    trust = np.full(model.code.shape, 0.5)
    for row in rates.collect():
        trust[number[row["lang"]]] = row["rates"]
    trust = np.maximum(trust, 0.01)
    return LanguageModel(model.languages, model.code, model.odds, trust / trust.sum(axis=1, keepdims=True))


def _bits(model: LanguageModel, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Texts x bits: the summed log-odds over the root of the number of n-grams."""
    out = np.zeros((len(ends) - 1, model.code.shape[1]))
    some = np.flatnonzero(ends[1:] > ends[:-1])
    if len(some):
        grams = _ngrams(data, ends)
        known = np.maximum(np.add.reduceat(grams < BUCKETS, ends[some], dtype=np.int64), 1)
        for bit in range(out.shape[1]):
            sums = np.add.reduceat(model.odds[:, bit][grams], ends[some], dtype=np.float64)
            out[some, bit] = sums / np.sqrt(known)
    return out


def decode(model: LanguageModel, bits: np.ndarray) -> np.ndarray:
    """Texts x languages: probabilities from the weighted logistic loss against each codeword."""
    margins = bits[:, None, :] * model.code[None, :, :]
    loss = (np.logaddexp(0, -margins) * model.trust[None, :, :]).sum(axis=2) * model.code.shape[1]
    likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return likely / likely.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, model: LanguageModel, *, text: str = "text", unsure: float = 0.6, name: str = "language") -> DataFrame:
    """``docs`` with a struct ``name``: ``lang_pred``, ``score`` from 0 to 1, ``ambiguous``.

    Each bit's classifier reads the whole text, and the language with the least loss against its
    codeword is chosen.  ``ambiguous`` marks scores under ``unsure``.  Null texts, texts without
    a letter, and all texts under a model that knows no language get ``und`` and score 0.  A column
    that is called ``name`` already is replaced.
    """
    names = [f.name for f in docs.schema]
    readable: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    packed = docs.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("row"), F.when(readable, F.col(text)).alias("text"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_slices(batches, "text"):
            known = rows.column(1).is_valid().to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score = np.zeros(len(known), int), known.astype(float)
            if len(model.languages) > 1:
                likely = decode(model, _bits(model, data, ends))
                best, score = likely.argmax(axis=1), np.where(known, likely.max(axis=1), 0.0)
            named = np.where(known, np.array([*model.languages, UNKNOWN], object)[best], UNKNOWN)
            columns = [rows.column(0), pa.array(named, pa.string()), pa.array(score), pa.array(known & (score < unsure))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "lang_pred", "score", "ambiguous"])

    row = packed.schema["row"].dataType.simpleString()
    out = packed.mapInArrow(work, f"row {row}, lang_pred string, score double, ambiguous boolean")
    return with_struct(out, name, ["lang_pred", "score", "ambiguous"])
