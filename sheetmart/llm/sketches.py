"""Fingerprints of texts as invertible Bloom lookup tables of their paragraphs.

Subtracting the tables of two versions leaves the paragraphs that only one of them has, and
peeling reads them out.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.common import packed, text_slices
from sheetmart.llm.order import with_next

#: Cells of a fingerprint; each paragraph goes to one cell in each third of a table.
CELLS = 18
WORDS = 16
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(seed)) * GOLDEN
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def paragraphs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digest of each paragraph and the number of its text.

    Paragraphs are lines; a line of more than 16 words gives one for every 16.  A paragraph that
    repeats in a text gets another digest each time, so that digests count.
    """
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = ~blank
    starts[1:] &= blank[:-1]
    begins = np.zeros(len(data), bool)
    begins[ends[:-1][ends[1:] > ends[:-1]]] = True
    starts |= begins & ~blank
    begins[1:] |= data[:-1] == 10
    word = np.cumsum(starts) - starts
    line = np.flatnonzero(begins)
    within = word - np.repeat(word[line], np.diff(np.append(line, len(data))))
    cuts = np.flatnonzero(begins | (starts & (within % WORDS == 0)))
    texts = np.searchsorted(ends, cuts, "right") - 1
    whole, digest = data.tobytes(), xxhash.xxh3_64_intdigest
    spans = itertools.pairwise([*cuts.tolist(), len(data)])
    keys = np.fromiter((digest(whole[a:b].strip()) for a, b in spans), np.uint64, len(cuts))
    order = np.lexsort((keys, texts))
    keys, texts = keys[order], texts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
    run = np.flatnonzero(new)
    again = np.arange(len(keys)) - np.repeat(run, np.diff(np.append(run, len(keys))))
    return keys + again.astype(np.uint64) * GOLDEN, texts


class Tables:
    """One table of ``cells`` cells for each of ``n`` texts: counts, and sums of digests and checks."""

    def __init__(self, n: int, cells: int) -> None:
        self.third = cells // 3
        self.counts = np.zeros((n, cells), np.int32)
        self.digests = np.zeros((n, cells), np.uint64)
        self.checks = np.zeros((n, cells), np.uint64)

    def add(self, keys: np.ndarray, of: np.ndarray, by: np.ndarray | int) -> None:
        for part in range(3):
            cell = _mix(keys, 3 * self.third + part) % np.uint64(self.third)
            at = (of, cell.astype(np.int64) + part * self.third)
            np.add.at(self.counts, at, by)
            np.bitwise_xor.at(self.digests, at, keys)
            np.bitwise_xor.at(self.checks, at, _mix(keys, 1))

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text, the digests read out with count 1 and -1, and whether nothing is left."""
        found = np.zeros((2, len(self.counts)), np.int64)
        while True:
            of, cell = np.nonzero((np.abs(self.counts) == 1) & (self.checks == _mix(self.digests, 1)))
            if not len(of):
                return found[0], found[1], ~(self.counts.any(axis=1) | self.digests.any(axis=1))
            keys, counts = self.digests[of, cell], self.counts[of, cell]
            order = np.lexsort((keys, of))
            of, keys, counts = of[order], keys[order], counts[order]
            new = np.ones(len(of), bool)
            new[1:] = (of[1:] != of[:-1]) | (keys[1:] != keys[:-1])
            of, keys, counts = of[new], keys[new], counts[new]
            np.add.at(found[0], of[counts > 0], 1)
            np.add.at(found[1], of[counts < 0], 1)
            self.add(keys, of, -counts)

    def written(self) -> list[str]:
        """Each table as text: the counts, digests and checks of its cells."""
        packed = np.concatenate([x.view(np.uint8) for x in (self.counts, self.digests, self.checks)], axis=1)
        return [base64.b64encode(row.tobytes()).decode() for row in packed]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Paragraphs that two versions share over all they have, for ``n`` pairs; 1 where none has any.

    Where peeling a pair's difference gets stuck, tables four times as large are tried.
    """
    sizes = [np.bincount(x[1], minlength=n) for x in (a, b)]
    only, other = np.zeros(n, np.int64), np.zeros(n, np.int64)
    todo, cells = np.arange(n), CELLS
    while len(todo):
        number = np.full(n, -1)
        number[todo] = np.arange(len(todo))
        tables = Tables(len(todo), cells)
        for (keys, of), sign in ((a, 1), (b, -1)):
            at = number[of]
            tables.add(keys[at >= 0], at[at >= 0], sign)
        more, less, done = tables.peel()
        only[todo[done]], other[todo[done]] = more[done], less[done]
        todo, cells = todo[~done], cells * 4
    both = sizes[0] - only
    union = both + only + other
    return np.divide(both, union, out=np.ones(n), where=union > 0)


def compare(texts: Sequence[tuple[np.ndarray, np.ndarray]]) -> tuple[list[list[str]], np.ndarray]:
    """Fingerprints of texts, and the likeness of the first version of each to its other ones.

    Each version comes as the bytes of all texts and the offsets between them.
    """
    n = len(texts[0][1]) - 1
    keys = [paragraphs(data, ends) for data, ends in texts]
    prints = []
    for own in keys:
        tables = Tables(n, CELLS)
        tables.add(*own, 1)
        prints.append(tables.written())
    return prints, np.stack([likeness(keys[0], other, n) for other in keys[1:]], axis=1)


def compare_versions(rows: DataFrame, *, text: str, others: Sequence[str]) -> DataFrame:
    """``rows`` without these texts, with their fingerprints and the likeness of ``text`` to ``others``.

    Adds an array ``fingerprints``, of ``text`` and each of ``others``, and an array ``near``, from
    0 to 1, one for each of ``others``.  Equal texts have equal fingerprints and likeness 1.  Null
    texts count as empty, and empty texts are alike.
    """
    texts = [text, *others]
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in texts]).alias("row")
    narrow = rows.select(kept, *[F.col(c).alias(f"text{i}") for i, c in enumerate(texts)])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, data, ends in text_slices(batches, "text0"):
            more = [next(text_slices([first], f"text{i}", 1 << 62))[1:] for i in range(1, len(texts))]
            prints, near = compare([(data, ends), *more])
            columns = [pa.array(list(zip(*prints, strict=True)), pa.list_(pa.string())), pa.array(near.tolist(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([first.column(0), *columns], ["row", "fingerprints", "near"])

    row = narrow.schema["row"].dataType.simpleString()
    out = narrow.mapInArrow(work, f"row {row}, fingerprints array<string>, near array<double>")
    return out.select("row.*", "fingerprints", "near")


def compare_edits(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text against an edited version of it and against the next text by ``doc_id``.

    The edited version has the last half of the characters, rounded down, replaced by as many from
    the start of the next text, or by all of it.  The last text is followed by the first.  Null
    texts count as empty.  Texts travel compressed, and are put together where they are compared.
    """
    zipped = docs.select(F.col(doc_id).alias("doc_id"), packed(F.coalesce(text, F.lit(""))).alias("text"))
    rows = with_next(zipped, "doc_id", "text", "next")

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unzip = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy()) >> 19
            for _, group in itertools.groupby(range(batch.num_rows), sizes.__getitem__):
                at = list(group)
                part = batch.slice(at[0], len(at))
                own, following = ([unzip(x).decode() for x in part.column(i).to_pylist()] for i in (1, 2))
                halves = [len(x) // 2 for x in own]
                edited = [x[: len(x) - half] + y[:half] for x, half, y in zip(own, halves, following, strict=True)]
                versions = [[x.encode() for x in texts] for texts in (own, edited, following)]
                joined = [(np.frombuffer(b"".join(x), np.uint8), np.cumsum([0, *map(len, x)])) for x in versions]
                prints, near = compare(joined)
                hashes = [hashlib.sha256(x).hexdigest() for x in versions[1]]
                columns = [part.column(0), list(map(len, own)), hashes, prints[0], prints[1], near[:, 0], near[:, 1]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [docs.schema[doc_id].dataType.simpleString(), "long", "string", "string", "string", "double", "double"]
    return rows.mapInArrow(work, ", ".join(map(" ".join, zip(names, kinds, strict=True))))
