"""Removal of long passages that stand in a table of texts before, byte by byte.

Every string of 100 bytes, a window, belongs to the least hash of the short strings in it, so equal
windows meet under one key, and neighbouring windows travel as one segment.  Segments with equal
bytes need no further look: all but the first are repeats.  Where a key has segments with different
bytes, these go through a merge of Burrows-Wheeler transforms, whose intervals of suffixes with a
common prefix of 100 bytes are the repeated windows.  Keys too common for one merge are split by
longer strings first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.common import packed, small, staged, text_slices
from sheetmart.llm.interleave import SHARD, common_prefixes
from sheetmart.operators.keys import assign_ids
from sheetmart.sources.tables import new_run_folder

GRAM = 24
#: A place holds the byte where a segment starts, whether it is known as a repeat, and its windows.
REPEAT, PLACE = 1 << 10, 1 << 11
BLOCK = 1 << 18
#: The windows of a key with more different segments are dealt anew, by longer strings.
HOT = 2000
#: Bytes of different segments under such a longer string, beyond which each window gets its own key.
WIDE = 1 << 19
FACTOR = 0x9E3779B97F4A7C15


def _spread(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


class Hashes:
    """Hashes of any strings in some bytes, from sums over their prefixes."""

    def __init__(self, data: np.ndarray) -> None:
        inverse = np.full(len(data), pow(FACTOR, -1, 1 << 64), np.uint64)
        self.powers = np.full(len(data) + 1, FACTOR, np.uint64)
        inverse[:1] = self.powers[0] = 1
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(inverse), out=self.sums[1:])
        np.cumprod(self.powers, out=self.powers)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _spread((self.sums[ends] - self.sums[starts]) * self.powers[starts])

    def all(self, size: int) -> np.ndarray:
        last = len(self.sums) - size
        return _spread((self.sums[size:] - self.sums[:last]) * self.powers[:last])


def _shifts(width: int) -> Iterator[int]:
    """Steps that widen a running minimum from 1 to ``width`` values."""
    reach = 1
    while reach < width:
        yield (step := min(reach, width - reach))
        reach += step


def segments(data: np.ndarray, ends: np.ndarray, size: int, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Key, hash of the bytes, start and number of windows of each segment in some texts.

    A segment's windows have the same string of ``gram`` bytes as their least, at the same place.
    """
    if len(data) < size:
        none = np.zeros(0, np.uint64)
        return none, none, none.astype(np.int64), none.astype(np.int64)
    hashes = Hashes(data)
    least = hashes.all(min(gram, size))
    width = size - min(gram, size) + 1
    n = len(data) - size + 1
    at = np.arange(len(least), dtype=np.int32)
    for shift in _shifts(width):
        right = least[shift:] < least[:-shift]
        at = np.where(right, at[shift:], at[:-shift])
        least = np.where(right, least[shift:], least[:-shift])
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    whole = text[:n] == text[size - 1 :]
    new = np.ones(n, bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1:n] != text[: n - 1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, n))
    starts, counts = starts[whole[starts]], counts[whole[starts]]
    return least[starts], hashes.of(starts, starts + counts + size - 1), starts, counts


def _find(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The segments of the texts; repeats within a slice are marked and not dealt by their key."""
    for rows, data, ends in text_slices(batches, "text"):
        key, content, start, count = segments(data, ends, size)
        text = np.searchsorted(ends, start, "right") - 1
        doc = rows.column(0).to_numpy()[text]
        place = (start - ends[text]) * PLACE + count
        order = np.lexsort((place, doc, content, key))
        key, content, doc, place = key[order], content[order], doc[order], place[order]
        again = np.zeros(len(key), bool)
        again[1:] = (key[1:] == key[:-1]) & (content[1:] == content[:-1])
        place[again] += REPEAT
        key[again] = _spread(doc[again].astype(np.uint64) + place[again].astype(np.uint64))
        yield _batch(key=key.view(np.int64), content=content.view(np.int64), doc=doc, place=place)


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _sort_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From segments by key, bytes and place: repeats, and the first of each where a key has several.

    Only the last row and the first segment of its key are held from batch to batch.
    """
    last, waiting = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, content, doc, place = (batch.column(i).to_numpy() for i in range(4))
        new_key, new = np.ones(len(key), bool), np.ones(len(key), bool)
        new_key[1:] = key[1:] != key[:-1]
        new[1:] = new_key[1:] | (content[1:] != content[:-1])
        if last is not None and last[0] == key[0]:
            new_key[0], new[0] = False, last[1] != content[0]
        repeat = ~new | (place & REPEAT > 0)
        other = new & ~new_key
        group = np.cumsum(new_key)
        several = np.bincount(group[other], minlength=group[-1] + 1) > 0
        open_ = other | (new_key & several[group])
        if waiting is not None and several[0]:
            yield _batch(doc=waiting[1], place=waiting[2], key=waiting[0], repeat=np.zeros(1, bool))
            waiting = None
        if new_key.any():
            at = np.flatnonzero(new_key)[-1]
            known = several[-1] or place[at] & REPEAT  # what is known as a repeat needs no comparison
            waiting = None if known else (key[at : at + 1].copy(), doc[at : at + 1].copy(), place[at : at + 1].copy())
        last = key[-1], content[-1]
        out = repeat | open_
        yield _batch(doc=doc[out], place=place[out] & ~REPEAT, key=key[out], repeat=repeat[out])


def _cut(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments that the rows list; those of hot keys are dealt by longer strings."""
    unzip = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        rows: list[tuple] = []
        hot: list[tuple] = []
        for doc, text, listed in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            data = unzip(text)
            for item in listed:
                start, count = divmod(item["place"], PLACE)
                row = item["key"], doc, item["place"], data[start : start + count + size - 1]
                (hot if item["hot"] else rows).append(row)
            if len(rows) + len(hot) > 10_000:
                yield _rows(rows + _dealt_anew(hot, size, (GRAM + size) // 2))
                rows, hot = [], []
        yield _rows(rows + _dealt_anew(hot, size, (GRAM + size) // 2))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    """Segments as a batch; a repeat needs no bytes."""
    columns = zip(*rows, strict=True) if rows else ([], [], [], [])
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "doc", "place", "part"])


def _dealt_anew(rows: list[tuple], size: int, gram: int) -> list[tuple]:
    """The windows of some segments as segments by their least string of ``gram`` bytes."""
    ends = np.cumsum([0] + [len(part) for *_, part in rows])
    key, _, start, count = segments(np.frombuffer(b"".join(r[3] for r in rows), np.uint8), ends, size, gram)
    row = np.searchsorted(ends, start, "right") - 1
    out = []
    for k, i, at, n in zip(key.view(np.int64).tolist(), row.tolist(), (start - ends[row]).tolist(), count.tolist(), strict=True):
        _, doc, place, part = rows[i]
        out.append((k, doc, (place // PLACE + at) * PLACE + n, part[at : at + n + size - 1]))
    return out


def _compare(batches: Iterable[pa.RecordBatch], size: int, deal: bool) -> Iterator[pa.RecordBatch]:
    """Repeats among segments that come by key, bytes and place, some hundred kilobytes at once.

    A segment with the bytes of the one before is a repeat; the others of a key are merged.  With
    ``deal``, a key with too many bytes for one merge has its windows returned one by one instead,
    under keys that only equal windows share.
    """
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    pool, pooled, copies = [], 0, []
    for _, group in groupby(rows, itemgetter(0)):
        held, length, last, wide = [], 0, None, False
        for row in group:
            if row[3] == last:
                copies.append((None, *row[1:3], None))
                if len(copies) > 10_000:
                    yield _rows(copies)
                    copies = []
                continue
            held.append(row)
            last = row[3]
            length += len(last)
            if deal and length > WIDE:
                yield _rows(_dealt_anew(held, size, size))
                held, length, wide = [], 0, True
        if wide:
            yield _rows(_dealt_anew(held, size, size))
            continue
        pool += held
        pooled += length
        if pooled > BLOCK:
            yield repeated_windows(pool, size)
            pool, pooled = [], 0
    yield _rows(copies)
    if pool:
        yield repeated_windows(pool, size)


def repeated_windows(rows: list[tuple], size: int) -> pa.RecordBatch:
    """Of segments (key, doc, place, bytes), the windows that an earlier place has too."""
    offsets, total = [], 0
    ring = max(SHARD, 4 * size)
    for *_, part in rows:
        if total % ring + len(part) + 1 > ring:
            total += -total % ring
        offsets.append(total)
        total += len(part) + 1
    text = np.zeros(total, np.uint8)
    for at, (*_, part) in zip(offsets, rows, strict=True):
        text[at : at + len(part)] = np.frombuffer(part, np.uint8) + np.uint8(1)  # UTF-8 has no byte 255
    ranks = common_prefixes(text, size, ring)
    doc, place = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    start, count = place // PLACE, place % PLACE
    row = np.repeat(np.arange(len(rows)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    rank = ranks[np.array(offsets)[row] + nth]
    order = np.lexsort((start[row] + nth, doc[row], rank))
    again = np.zeros(len(row), bool)
    again[order[1:]] = rank[order[1:]] == rank[order[:-1]]
    first = again.copy()
    first[1:] &= ~again[:-1] | (nth[1:] == 0)
    runs = np.flatnonzero(first)
    long = np.bincount(np.cumsum(first)[again] - 1, minlength=len(runs)) if len(runs) else runs
    places = (start[row[runs]] + nth[runs]) * PLACE + long
    return _rows([(None, d, p, None) for d, p in zip(doc[row[runs]].tolist(), places.tolist(), strict=True)])


def _numbered(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Ids and texts with ``doc``, a whole number in the order of ids and different for each row."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = docs.agg(F.count(F.lit(1)), F.count_distinct(doc_id)).first()
    if counts[0] == counts[1] and dict(rows.dtypes)["doc_id"] in ("int", "bigint"):
        return rows.withColumn("doc", F.col("doc_id").cast("long"))
    return staged(assign_ids(rows, "doc", ["doc_id"], new_run_folder(docs.sparkSession, "numbers")))


def drop_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", size: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` and ``kept`` for every row of ``docs``.

    Removed is each byte covered by a string of ``size`` bytes that also starts earlier: in a row
    with a smaller id, or before in the same text, also where both overlap.  All strings are judged
    on the texts as they come.  ``removed`` lists the longest removed runs by start and end, and
    ``kept`` has the other bytes.  Null texts count as empty.  Null ids come last; rows with equal
    ids follow each other by text, and of equal rows one comes first.  ``size`` is at most 1000.
    """
    rows = _numbered(docs, doc_id, text)
    found = rows.select("doc", "text").mapInArrow(lambda b: _find(b, size), "key long, content long, doc long, place long")
    dealt = found.repartition("key").sortWithinPartitions("key", "content", "doc", "place")
    sorted_out = staged(dealt.mapInArrow(_sort_out, "doc long, place long, key long, repeat boolean"))

    unclear = sorted_out.where("not repeat")
    hot = small(unclear.groupBy("key").count().where(F.col("count") > HOT).select("key", F.lit(True).alias("hot")))
    item = F.struct("place", "key", F.coalesce("hot", F.lit(False)).alias("hot"))
    listed = unclear.join(hot, "key", "left").groupBy("doc").agg(F.collect_list(item).alias("items"))
    zipped = rows.select("doc", "doc_id", packed("text").alias("text"))
    cut = zipped.join(listed, "doc").select("doc", "text", "items")
    kinds = "key long, doc long, place long, part binary"

    def compared(found: DataFrame, deal: bool) -> DataFrame:
        met = found.repartition("key").sortWithinPartitions("key", "part", "doc", "place")
        return met.mapInArrow(lambda b: _compare(b, size, deal), kinds)

    first = staged(compared(cut.mapInArrow(lambda b: _cut(b, size), kinds), True))
    more = first.where("part is null").unionByName(compared(first.where("part is not null"), False))

    repeats = sorted_out.where("repeat").select("doc", "place").unionByName(more.select("doc", "place"))
    places = repeats.groupBy("doc").agg(F.collect_list("place").alias("places"))
    joined = zipped.join(places, "doc", "left").select("doc_id", "text", "places")
    kind = joined.schema["doc_id"].dataType.simpleString()
    out = f"doc_id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return joined.mapInArrow(lambda b: _remove(b, size), out)


def _remove(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    unzip = zstandard.ZstdDecompressor().decompress
    runs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for whole in batches:
        for at in range(0, whole.num_rows, 512):
            batch = whole.slice(at, 512)
            lengths, removed, kept = [], [], []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                data = np.frombuffer(unzip(text), np.uint8)
                place = places.values.to_numpy() if places.is_valid else np.zeros(0, np.int64)
                start = place // PLACE
                edges = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + place % PLACE + size - 1, minlength=len(data) + 1)
                gone = np.cumsum(edges[:-1]) > 0
                turns = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
                lengths.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
                kept.append(data[~gone].tobytes())
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(removed, runs), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])
