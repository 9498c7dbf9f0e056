"""SentencePiece encoding with the N best segmentations of a text, and decoding.

Words repeat, so each distinct word of a batch is segmented once.  A forward Viterbi pass over the
lattice of its pieces gives the best segmentation, and how much the second best loses.  The N best
of a text differ from its best only in the few words that lose least; for these, a backward A*
search with the forward scores as exact heuristics lists the alternatives in order.
"""

from __future__ import annotations

import heapq
import itertools
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sheetmart.llm.common import text_slices, with_struct

#: No piece goes on from one of these units to the next: blanks with a word, blanks, a line end.
UNITS = re.compile(r" *[^ \n]+| +|\n")
MULTIPLIER = 0x9E3779B97F4A7C15
#: Log-probabilities are whole numbers of 1 / UNIT in the search for the N best.
UNIT = 1 << 40


@dataclass(frozen=True)
class PieceModel:
    """The pieces of a vocabulary, with blanks written as such, and their log-probabilities."""

    ids: dict[str, int]
    log_p: dict[str, float]
    #: ids for the 256 bytes, for characters without a piece
    byte_ids: list[int]
    #: what each id decodes to
    surface: list[bytes]
    #: the log-probability of a character without a piece
    unknown: float
    longest: int = field(default=1)

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of the pieces with id and log-probability, and a filter of hashes."""
        names = list(self.ids)
        hashes = np.array([_hash(p) for p in names], np.uint64)
        order = np.argsort(hashes)
        seen = np.zeros(1 << 22, bool)
        seen[_slot(hashes)] = True
        ids = np.array([self.ids[p] for p in names])
        return hashes[order], ids[order], np.array([self.log_p[p] for p in names])[order], seen


def _hash(piece: str) -> int:
    total, power, inverse = 0, 1, pow(MULTIPLIER, -1, 1 << 64)
    for c in piece:
        total, power = (total + (ord(c) + 1) * power) % (1 << 64), power * inverse % (1 << 64)
    return total


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(42)


def load_model(path: str) -> PieceModel:
    """Reads a SentencePiece model file.

    Unigram models state log-probabilities.  Models by byte-pair merges only rank their pieces;
    then the piece of rank r gets a share in proportion to 1 / (r + 1), as word frequencies have.
    """
    sp = SentencePieceProcessor(model_file=path)
    every = range(sp.get_piece_size())
    special = {i for i in every if sp.is_unknown(i) or sp.is_control(i) or sp.is_unused(i) or sp.is_byte(i)}
    ids = {sp.id_to_piece(i).replace("▁", " "): i for i in every if i not in special}
    if any(" " in p.lstrip(" ") or "\n" in p[1:] or "\n" in p[:-1] for p in ids):
        raise ValueError("pieces that go on after a blank or a line end are not supported")
    scores = {p: sp.get_score(i) for p, i in ids.items()}
    if all(s == int(s) for s in scores.values()):
        ranked = sorted(ids, key=lambda p: (-scores[p], ids[p]))
        total = math.log(sum(1 / (r + 1) for r in range(len(ranked))))
        scores = {p: -math.log(r + 1) - total for r, p in enumerate(ranked)}
    surface = [b"" if i in special else sp.id_to_piece(i).replace("▁", " ").encode() for i in every]
    byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    for b, i in enumerate(byte_ids):
        if sp.is_byte(i):
            surface[i] = bytes([b])
    return PieceModel(ids, scores, byte_ids, surface, min(scores.values()) - 10, max(map(len, ids)))


def n_best(word: str, model: PieceModel, n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best segmentations of ``word`` into pieces, best first, with log-probabilities.

    The search goes backward from the end.  What a partial path can still reach at best is the
    forward score of its first character, so paths come off the heap in order.  Scores are summed as
    whole numbers: equal paths then tie exactly, and the newest goes first, straight to the start.
    """
    ending: list[list[tuple[int, int, tuple[int, ...]]]] = [[] for _ in range(len(word) + 1)]
    best = [0] * (len(word) + 1)
    for end in range(1, len(word) + 1):
        for start in range(max(0, end - model.longest), end):
            piece = word[start:end]
            if piece in model.ids:
                ending[end].append((start, round(model.log_p[piece] * UNIT), (model.ids[piece],)))
        if not ending[end] or ending[end][-1][0] < end - 1:
            fallback = tuple(model.byte_ids[b] for b in word[end - 1].encode())
            ending[end].append((end - 1, round(model.unknown * UNIT), fallback))
        best[end] = max(best[start] + score for start, score, _ in ending[end])
    found: list[tuple[float, list[int]]] = []
    count = itertools.count(0, -1)
    heap: list = [(-best[-1], next(count), len(word), 0, None)]
    while heap and len(found) < n:
        cost, _, at, gained, path = heapq.heappop(heap)
        if at == 0:
            ids: list[int] = []
            while path:
                ids += path[0]
                path = path[1]
            found.append((-cost / UNIT, ids))
            continue
        for start, score, ids_of in ending[at]:
            total = gained + score
            heapq.heappush(heap, (-(total + best[start]), next(count), start, total, (ids_of, path)))
    return found


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes of the runs that begin at ``starts`` and have ``sizes``, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


@dataclass
class Segmented:
    """Distinct words with their best ids, score, and loss of the second best segmentation."""

    ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    score: np.ndarray
    loss: np.ndarray


def _lattice(points: np.ndarray, ends: np.ndarray, model: PieceModel) -> tuple[np.ndarray, ...]:
    """Every piece that fits in a word: where it ends, its length, entry and log-probability.

    An entry is an id, or minus one minus the code point of a character without a piece.
    """
    hashes, ids, log_p, seen = model.table
    n = len(points)
    inverse = np.full(n, pow(MULTIPLIER, -1, 1 << 64), np.uint64)
    powers = np.full(n, MULTIPLIER, np.uint64)
    if n:
        inverse[0] = powers[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((points.astype(np.uint64) + np.uint64(1)) * np.cumprod(inverse), dtype=np.uint64)))
    powers = np.cumprod(powers)
    until = np.repeat(ends[1:], np.diff(ends))
    found = []
    for size in range(1, max(min(model.longest, n), 1) + 1):
        hashed = (sums[size:] - sums[:-size]) * powers[: n - size + 1]
        start = np.flatnonzero(seen[_slot(hashed)])
        start = start[start + size <= until[start]]
        at = np.minimum(np.searchsorted(hashes, hashed[start]), len(hashes) - 1)
        good = hashes[at] == hashed[start]
        start, at = start[good], at[good]
        found.append((start + size, np.full(len(start), size), ids[at], log_p[at]))
        if size == 1:
            lone = np.ones(n, bool)
            lone[start] = False
            lone = np.flatnonzero(lone)
            found.append((lone + 1, np.ones(len(lone), int), -1 - points[lone].astype(int), np.full(len(lone), model.unknown)))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def segment(words: list[str], model: PieceModel, limit: int = 1 << 16) -> Segmented:
    """The best segmentation of each word, for about ``limit`` characters at a time.

    A character costs up to a kilobyte for all pieces that end at it, so this bounds the memory.
    """
    ends = np.cumsum([0, *map(len, words)])
    parts, start = [], 0
    while start < len(words) or not parts:
        stop = max(int(np.searchsorted(ends, ends[start] + limit, "right")) - 1, start + 1)
        parts.append(_segment(words[start:stop], model))
        start = stop
    before = np.cumsum([0, *[len(p.ids) for p in parts]])
    starts = [p.starts + shift for p, shift in zip(parts, before[:-1], strict=True)]
    rest = [np.concatenate([getattr(p, name) for p in parts]) for name in ("sizes", "score", "loss")]
    return Segmented(np.concatenate([p.ids for p in parts]), np.concatenate(starts), *rest)


def _segment(words: list[str], model: PieceModel) -> Segmented:
    """The forward pass over all ``words`` at once, one character after the other."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.concatenate(([0], np.cumsum(sizes)))
    end, size, entry, score = _lattice(points, ends, model)
    word = np.searchsorted(ends, end, "left") - 1
    # A word has one node more than characters: node = character + number of the word.
    node, local = end + word, end - ends[word]
    # By place in the word, then node, then the longest piece first: one key sorts faster than three.
    order = np.argsort((local * (len(points) + len(words) + 1) + node) * (model.longest + 1) + model.longest - size)
    node, size, entry, score, local, word = (x[order] for x in (node, size, entry, score, local, word))
    best = np.zeros(len(points) + len(words))
    chosen = np.full(len(best), -1)
    steps = np.searchsorted(local, np.arange(1, (sizes.max() if len(sizes) else 0) + 2))
    for a, b in itertools.pairwise(steps.tolist()):
        at = node[a:b]
        reached = best[at - size[a:b]] + score[a:b]
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        top = np.maximum.reduceat(reached, first)
        best[at[first]] = top
        ties = np.flatnonzero(reached == np.repeat(top, np.diff(np.append(first, len(at)))))
        chosen[at[ties[::-1]]] = a + ties[::-1]
    last = ends[1:] + np.arange(len(words))
    on_path, here = np.zeros(len(best), bool), last[sizes > 0]
    while len(here):
        on_path[here] = True
        here = here - size[chosen[here]]
        here = here[chosen[here] >= 0]
    loss = np.full(len(words), np.inf)
    other = np.flatnonzero(on_path[node])
    other = other[chosen[node[other]] != other]
    np.minimum.at(loss, word[other], best[node[other]] - best[node[other] - size[other]] - score[other])
    path = chosen[np.flatnonzero(on_path)]
    return Segmented(*_spelled(entry[path], word[path], len(words), model), best[last], loss)


def _spelled(entries: np.ndarray, words: np.ndarray, n: int, model: PieceModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids with the start and size of each word; characters without a piece turn into bytes."""
    lone, back = np.unique(entries[entries < 0], return_inverse=True)
    spelled = [[model.byte_ids[b] for b in chr(-1 - e).encode()] for e in lone.tolist()]
    sizes = np.ones(len(entries), np.int64)
    sizes[entries < 0] = np.array([len(s) for s in spelled], np.int64)[back] if len(lone) else 0
    ids = np.repeat(entries, sizes)
    ids[np.repeat(entries < 0, sizes)] = np.array([i for b in back.tolist() for i in spelled[b]], ids.dtype)
    of = np.bincount(words, sizes, n).astype(np.int64)
    return ids.astype(np.int32), np.cumsum(of) - of, of


def encode(docs: DataFrame, model: PieceModel, *, text: str = "text", n: int = 3, name: str = "pieces") -> DataFrame:
    """``docs`` with a struct ``name``: ``ids`` and ``score`` of the best segmentation, and ``others``.

    ``others`` holds the next best, up to ``n`` in all, in the same form; a text with fewer has
    fewer.  The whole text is encoded, after one blank as a word start.  Null and empty texts have
    no ids, score 0 and no others.  A column that is called ``name`` already is replaced.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[tuple[float, list[int]]]] = {}
        for rows, data, ends in text_slices(batches, "text"):
            whole = data.tobytes()
            texts = [whole[a:b].decode() for a, b in itertools.pairwise(ends.tolist())]
            units = [UNITS.findall(" " + t) if t else [] for t in texts]
            coded = pa.array(list(itertools.chain.from_iterable(units)), pa.string()).dictionary_encode()
            words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            if sum(map(len, known)) > 1 << 18:
                known.clear()
            yield _encoded(rows, words, codes, np.cumsum([0, *map(len, units)]), model, n, known)

    row = packed.schema["row"].dataType.simpleString()
    found = "ids array<int>, score double, others array<struct<score:double,ids:array<int>>>"
    return with_struct(packed.mapInArrow(work, f"row {row}, {found}"), name, ["ids", "score", "others"])


def _encoded(rows, words, codes, ends, model, n, known) -> pa.RecordBatch:
    found = segment(words, model)
    ids = found.ids[ragged(found.starts[codes], found.sizes[codes])]
    unit_ends = np.concatenate(([0], np.cumsum(found.sizes[codes])))
    text_ends = unit_ends[ends]
    scores = [math.fsum(found.score[codes[a:b]]) for a, b in itertools.pairwise(ends.tolist())]
    losses = found.loss[codes]
    others: list[list[dict]] = []
    for i, (a, b) in enumerate(itertools.pairwise(ends.tolist())):
        near = losses[a:b]
        if b - a > n - 1:
            near = np.argpartition(near, n - 2)[: n - 1] if n > 1 else near[:0]
        else:
            near = np.arange(b - a)
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        for unit in near.tolist():
            code = codes[a + unit]
            if losses[a + unit] < math.inf:
                word = words[code]
                if word not in known:
                    known[word] = n_best(word, model, n)
                start = found.starts[code]
                own = found.ids[start : start + found.sizes[code]].tolist()
                changes = [(max(found.score[code] - s, 0.0), new) for s, new in known[word] if new != own][: n - 1]
                ways += [(lost + more, (*change, (unit, new))) for lost, change in ways for more, new in changes]
                ways = sorted(ways, key=lambda w: w[0])[:n]
        others.append([{"score": scores[i] - lost, "ids": _changed(ids, unit_ends, a, b, change)} for lost, change in ways if change][: n - 1])
    offsets = pa.array(text_ends.astype(np.int32))
    best = pa.ListArray.from_arrays(offsets, pa.array(ids))
    kind = pa.list_(pa.struct([("score", pa.float64()), ("ids", pa.list_(pa.int32()))]))
    columns = [rows.column(0), best, pa.array(scores, pa.float64()), pa.array(others, kind)]
    return pa.RecordBatch.from_arrays(columns, ["row", "ids", "score", "others"])


def _changed(ids: np.ndarray, unit_ends: np.ndarray, a: int, b: int, change: tuple) -> np.ndarray:
    """The ids of a text's units ``a`` to ``b`` with some units spelled otherwise."""
    parts, at = [], unit_ends[a]
    for unit, new in sorted(change):
        parts += [ids[at : unit_ends[a + unit]], np.array(new, np.int32)]
        at = unit_ends[a + unit + 1]
    return np.concatenate([*parts, ids[at : unit_ends[b]]])


def decode(encoded: DataFrame, model: PieceModel, *, ids: str = "ids", name: str = "text") -> DataFrame:
    """``encoded`` with ``name``, the text that ``ids`` stand for; null ids give a null text.

    A column that is called ``name`` already is replaced.

    Undoes :func:`encode` exactly, for any of the segmentations.
    """
    surface = b"".join(model.surface)
    sizes = np.fromiter(map(len, model.surface), np.int64, len(model.surface))
    starts = np.cumsum(sizes) - sizes
    flat = np.frombuffer(surface, np.uint8)

    @F.arrow_udf("string")
    def spelled(every: pa.Array) -> pa.Array:
        out = [pa.array([], pa.string())]
        for at in range(0, len(every), 256):
            lists = every.slice(at, 256)
            values = lists.flatten().to_numpy()
            counts = np.array(lists.value_lengths().fill_null(0))
            data = flat[ragged(starts[values], sizes[values])]
            ends = np.concatenate(([0], np.cumsum(sizes[values])))[np.concatenate(([0], np.cumsum(counts)))]
            text = data.tobytes()
            texts = [text[a + (b > a) : b].decode(errors="replace") for a, b in itertools.pairwise(ends.tolist())]
            out.append(pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False)))
        return pa.concat_arrays(out)

    # Only the ids go through Python; all other columns stay where they are.
    kept = [F.col(f"`{c}`") for c in encoded.columns if c.lower() != name.lower()]
    return encoded.select(*kept, spelled(F.col(ids).cast("array<int>")).alias(name))
