"""SimHash near-duplicates: 64-bit fingerprints linked through Burkhard-Keller trees."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.common import by_block, meeting_blocks, runs, staged, text_slices
from sheetmart.llm.components import connected_components

#: Maps A-Z to a-z and every other byte to itself.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
HASH_SEED = 42


def fingerprint(text: bytes, words_each: int = 3) -> int:
    """The SimHash of one lower-cased UTF-8 text over shingles of ``words_each`` words."""
    words = text.split()  # splits bytes at space and the controls 9 to 13 only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= words_each:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - words_each + 1]
    hashed = xxhash.xxh64_intdigest
    cuts = zip(starts.tolist(), ends[words_each - 1 :].tolist(), strict=True)
    hashes = np.fromiter((hashed(joined[a:b], HASH_SEED) for a, b in cuts), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    words_each: int = 3,
    radius: int = 3,
    blocks: int = 5,
    shard: int = 4096,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Fingerprints that differ in at most ``radius`` bits are linked, and ``component_id`` is the
    smallest id that links reach.  Texts without words, empty and null ones, have fingerprint
    zero and link like others.  A null id stays null and never names a component; rows with
    equal ids keep a row each.

    Within the radius, two fingerprints agree on ``blocks - radius`` of ``blocks`` blocks of bits.
    So the distinct fingerprints meet in groups of equal blocks, large groups in shards, and a
    tree over each shard is searched for the links.
    """
    printed = staged(_fingerprints(docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")), words_each))
    ids = printed.groupBy("print").agg(F.min("doc").alias("first"))
    edges = np.linspace(0, 64, blocks + 1).astype(int).tolist()
    bands = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in itertools.pairwise(edges)]
    masks = [sum(c) for c in itertools.combinations(bands, blocks - radius)]
    keys = [
        F.struct(F.lit(i).alias("band"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bits"))
        for i, m in enumerate(masks)
    ]
    keyed = ids.select("print", F.explode(F.array(*keys)).alias("key")).select("print", "key.*")
    blocked = by_block(meeting_blocks(keyed, ["band", "bits"], "print", shard))
    links = blocked.mapInArrow(lambda batches: _links(batches, radius), "a long, b long")
    roots = connected_components(links, "a", "b")
    ids = ids.join(roots, ids["print"] == roots["node"], "left")
    ids = ids.select("print", "first", F.coalesce("root", "print").alias("root"))
    least = ids.groupBy("root").agg(F.min("first").alias("component_id"))
    named = ids.join(least, "root").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return printed.join(named, "print").select(F.col("doc").alias("doc_id"), digits, "component_id")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _fingerprints(docs: DataFrame, words_each: int) -> DataFrame:
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_slices(batches, "text"):
            lower = data.tobytes().translate(LOWER)
            found = [fingerprint(lower[a:b], words_each) for a, b in itertools.pairwise(ends.tolist())]
            prints = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([rows.column(0), prints], ["doc", "print"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(work, f"doc {kind}, print long")


def _links(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for run in runs(batches):
        prints = run.column("print").to_numpy().view(np.uint64)
        part = run.column("part").to_numpy()
        if part.any():  # search the tree over one part for the members of the other
            a, b = tree_links(prints[part == 0], prints[part == 1], radius)
        else:
            a, b = tree_links(prints, prints, radius)
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def tree_links(members: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that tie together all members and queries within ``radius`` bits of each other.

    A node of the tree keeps a member; its children hold the rest by their distance to it.  All
    queries go down together: a query at distance d from a node follows only the children at
    d - radius to d + radius.  Of the links found, those that join what is not yet joined are
    kept, one fewer than the joined values at most, so a large group doesn't give all its pairs.
    """
    values, at = np.unique(np.concatenate((members, queries)), return_inverse=True)
    label = np.arange(len(values))
    kept: list[tuple[int, int]] = []
    todo = [(np.unique(at[: len(members)]), np.unique(at[len(members) :]))]
    while todo:
        below, asking = todo.pop()
        node, below = below[0], below[1:]
        apart = np.bitwise_count(values[asking] ^ values[node]).astype(np.int16)
        near = asking[apart <= radius]
        labels, first = np.unique(label[near], return_index=True)
        new = labels != label[node]
        if new.any():
            kept += [(node, near[i]) for i in first[new]]
            label[np.isin(label, labels[new])] = label[node]
        if len(below):
            far = np.bitwise_count(values[below] ^ values[node]).astype(np.int16)
            order = np.argsort(far, kind="stable")
            below, far = below[order], far[order]
            cuts = np.flatnonzero(far[1:] != far[:-1]) + 1
            for child, distance in zip(np.split(below, cuts), far[np.concatenate(([0], cuts))], strict=True):
                reach = asking[np.abs(apart - distance) <= radius]
                if len(reach) > 1 or len(reach) and reach[0] != child[0]:
                    todo.append((child, reach))
    pairs = np.array(kept, np.int64).reshape(-1, 2)
    return values[pairs[:, 0]], values[pairs[:, 1]]
