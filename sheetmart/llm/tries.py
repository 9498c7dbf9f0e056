"""A prefix trie of conversations, read off their sorted order with range-minimum queries."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.llm.common import small, staged

#: Length of the digest that stands for a turn.
TURN = 32
NOBODY = hashlib.sha256(b"").hexdigest()
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
FOUND = pa.schema(
    [("key", pa.string()), ("parent", pa.string()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64())]
    + [(name, pa.int64()) for name in SUMS]
    + [("ends", pa.string()), ("range", pa.int32()), ("first", pa.string()), ("last", pa.string()), ("sizes", pa.list_(pa.int64()))]
)
FOUND_DDL = (
    "key string, parent string, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends string, range int, first string, last string, sizes array<long>"
)


def prefix_trie(conversations: DataFrame, *, conv_id: str = "conv_id", turns: str = "turns", block: int = 1 << 19) -> DataFrame:
    """One row for each distinct sequence of first turns that conversations start with.

    ``conversations`` has a whole number ``conv_id`` and ``turns``, an array of structs with
    ``role`` and ``text``.  A node's members are the conversations that start with its turns; its
    ``conv_id`` is their least.  ``parent_conv_id`` is that of the node one turn up, ``n_convs`` the
    number of members, ``n_children`` the number of nodes one turn down, ``n_leaves`` the number of
    nodes below or at it without children.  ``saved_tokens`` sums over the same nodes how many
    UTF-8 bytes of their last text a cache of shared prefixes saves: all but one member's.
    ``ends_sha256`` is the SHA-256 of the comma-joined ids, ascending, of the members that end there.

    A null role or text counts as empty, null ``turns`` as none; conversations without turns belong
    to the root.  Rows without an id are left out, rows with equal id count one by one.  Without any
    conversation there is no node, not even the root.

    Equal conversations are counted first and the distinct ones sorted.  Each block of about
    ``block`` turns finds the members of its prefixes by binary search over a sparse table of
    common prefix lengths.  Prefixes that go past the ends of a block add up by key.  One task
    reads the ids of a node's ends, already joined in large pieces.
    """
    rows = conversations.where(F.col(conv_id).isNotNull())
    said = F.coalesce(F.col(turns), F.array().cast(rows.schema[turns].dataType))
    role = lambda turn: F.coalesce(turn["role"], F.lit(""))
    text = lambda turn: F.coalesce(turn["text"], F.lit(""))
    digest = lambda turn: F.md5(F.concat(F.octet_length(role(turn)).cast("string"), F.lit(":"), role(turn), text(turn)).cast("binary"))
    keyed = rows.select(
        F.col(conv_id).cast("long").alias("id"),
        F.array_join(F.transform(said, digest), "").alias("path"),
        F.transform(said, lambda turn: F.octet_length(text(turn)).cast("long")).alias("sizes"),
    )
    ids = F.sort_array(F.collect_list("id"))
    joined = F.array_join(F.transform(ids, lambda i: i.cast("string")), ",")
    counted = keyed.groupBy("path", F.floor(F.col("id") / 65536).alias("chunk")).agg(
        F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("id").alias("least"), joined.alias("ids")
    )
    ordered = staged(counted).repartitionByRange("path").sortWithinPartitions("path", "chunk")
    found = staged(ordered.mapInArrow(lambda batches: _range_nodes(batches, block), FOUND_DDL))

    edges = found.where("range is not null").select("range", "first", "last", "sizes")
    seams = edges.withColumn("before", F.lag("last").over(Window.orderBy("range"))).where("before is not null")
    seams = seams.select("before", "first", "sizes").mapInArrow(_seams, FOUND_DDL)
    nodes = found.where("range is null")
    open_parts = nodes.where("key is not null").unionByName(seams)
    merged = open_parts.groupBy("key").agg(
        *[F.max(c).alias(c) for c in ("parent", "depth", "ends")], F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS]
    )
    merged = small(merged)
    closed = nodes.where("key is null").drop("range", "first", "last", "sizes")
    every = closed.unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")))
    above = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    reached = every.where("parent is not null").drop("parent_conv_id").join(above, "parent").withColumnRenamed("above", "parent_conv_id")
    return every.where("parent is null").unionByName(reached).select(
        "conv_id", "depth", "parent_conv_id", *SUMS, F.coalesce("ends", F.lit(NOBODY)).alias("ends_sha256")
    )


def _range_nodes(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Nodes of a sorted range, block by block, and at the end the range's first and last conversation."""
    held: list[tuple] = []
    turns, before, first = 0, None, None
    for row in _distinct(batches):
        first = first or row
        held.append(row)
        turns += len(row[1]) + 1
        if turns >= limit:
            yield from _block_nodes(held, before)
            held, turns, before = [], 0, row[0]
    last = held[-1][0] if held else before
    if held:
        yield from _block_nodes(held, before)
    if first:
        yield _batch(range=[TaskContext.get().partitionId()], first=[first[0]], last=[last], sizes=[first[1]])


def _distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """``path, sizes, members, least id, digest of all ids`` for each run of rows with equal path."""
    now = None
    for batch in batches:
        columns = [batch.column(batch.schema.get_field_index(name)).to_pylist() for name in ("path", "sizes", "n", "least", "ids")]
        for path, sizes, n, least, ids in zip(*columns, strict=True):
            if now and now[0] == path:
                now[4].update(b"," + ids.encode())
                now = (path, sizes, now[2] + n, min(now[3], least), now[4])
                continue
            if now:
                yield (*now[:4], now[4].hexdigest())
            now = (path, sizes, n, least, hashlib.sha256(ids.encode()))
    if now:
        yield (*now[:4], now[4].hexdigest())


def _batch(**columns) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * n), f.type, from_pandas=True) for f in FOUND], schema=FOUND)


def _keys(path: str) -> np.ndarray:
    """A key for each prefix of a conversation, the empty one first."""
    running = hashlib.md5()
    keys = [running.hexdigest()]
    for at in range(0, len(path), TURN):
        running.update(path[at : at + TURN].encode())
        keys.append(running.hexdigest())
    return np.array(keys, object)


def minima(values: np.ndarray) -> list[np.ndarray]:
    """A sparse table: entry ``i`` of level ``k`` is the least of ``2**k`` values from ``i`` on."""
    table, step = [values], 1
    while 2 * step <= len(values):
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
        step *= 2
    return table


def extents(common: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last row that share ``depth`` turns with ``row``, by binary search on each side.

    ``common`` is the sparse table of what each row has in common with the one before it.
    """
    left, right = row.copy(), row.copy()
    for level in range(len(common) - 1, -1, -1):
        step, least = 1 << level, common[level]
        fits = np.flatnonzero(right + step < len(common[0]))
        fits = fits[least[right[fits] + 1] >= depth[fits]]
        right[fits] += step
        fits = np.flatnonzero(left - step >= 0)
        fits = fits[least[left[fits] - step + 1] >= depth[fits]]
        left[fits] -= step
    return left, right


def _block_nodes(rows: list[tuple], before: str | None) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted distinct conversations; those at either end of the block get a key.

    ``before`` is the conversation before the block, where the same task has seen it.
    """
    paths, sizes, members, least, ends = zip(*rows, strict=True)
    if before is not None:
        yield _seam(before, paths[0], sizes[0])
    members, least = np.array(members), np.array(least)
    lengths = np.array([len(path) // TURN for path in paths])
    turns = np.frombuffer("".join(paths).encode(), f"S{TURN}")
    offset = np.cumsum(lengths) - lengths
    n = len(paths)

    common = np.zeros(n, np.int64)
    common[0] = -1
    alive, depth = np.arange(1, n), 0
    while len(alive):
        alive = alive[np.minimum(lengths[alive - 1], lengths[alive]) > depth]
        alive = alive[turns[offset[alive - 1] + depth] == turns[offset[alive] + depth]]
        depth += 1
        common[alive] = depth

    # One candidate for each prefix of each conversation; the first member's stands for the node.
    row = np.repeat(np.arange(n), lengths + 1)
    start = offset + np.arange(n)
    depth = np.arange(len(row)) - start[row]
    left, right = extents(minima(common), row, depth)
    node = np.flatnonzero(left == row)
    at, first, last, level = node, row[node], right[node], depth[node]
    up = np.maximum(at - 1, 0)
    parent = np.where(level > 0, start[left[up]] + level - 1, -1)
    children = np.bincount(parent[parent >= 0], minlength=len(row))[at]

    steps = np.zeros(len(row), np.int64)
    steps[depth > 0] = np.concatenate([np.array(s, np.int64) for s in sizes])
    running = np.cumsum(steps)
    spent = running - running[start][row]
    total = spent[start + lengths]
    above = np.where(level > 0, spent[up], 0)
    sums = lambda values: np.concatenate(([0], np.cumsum(values)))
    ranged = lambda values, a, b: (lambda s: s[b + 1] - s[a])(sums(values))
    count = ranged(members, first, last)
    new = total - spent[start + np.maximum(common, 0)]
    once = ranged(new, first + 1, last) + total[first] - above
    ended = common != np.concatenate(([-2], lengths[:-1]))
    leaves = ranged(ended, first + 1, last) + 1

    ids, width = np.empty(len(node), np.int64), np.frexp(last - first + 1)[1] - 1
    for k, lows in enumerate(minima(least)):
        some = width == k
        ids[some] = np.minimum(lows[first[some]], lows[last[some] - (1 << k) + 1])
    of = np.full(len(row), -1)
    of[at] = np.arange(len(node))
    over = of[parent]
    is_open = (first == 0) | (last == n - 1)
    open_above = (level > 0) & is_open[over]
    head, tail = _keys(paths[0]), _keys(paths[-1])

    def key_of(some: np.ndarray, which: np.ndarray) -> np.ndarray:
        out = np.full(len(node), None, object)
        on_head = some & (first[which] == 0)
        out[on_head] = head[level[which[on_head]]]
        on_tail = some & ~on_head
        out[on_tail] = tail[level[which[on_tail]]]
        return out

    yield _batch(
        key=key_of(is_open, np.arange(len(node))),
        parent=key_of(open_above, over),
        depth=level,
        conv_id=ids,
        parent_conv_id=pa.array(ids[over], mask=(level == 0) | open_above),
        n_convs=count,
        n_children=children,
        n_leaves=leaves,
        saved_tokens=ranged(members * total, first, last) - count * above - once,
        ends=np.where(lengths[first] == level, np.array(ends, object)[first], None),
    )


def _seam(before: str, path: str, sizes: list[int]) -> pa.RecordBatch:
    """What two neighbours' shared prefixes were counted twice for, as they lie in different blocks."""
    shared = 0
    while shared < min(len(before), len(path)) and before[shared : shared + TURN] == path[shared : shared + TURN]:
        shared += TURN
    extended, shared = shared == len(before), shared // TURN
    depth = np.arange(shared + 1)
    twice = np.cumsum(np.array([0, *sizes[:shared]])[::-1])[::-1]
    return _batch(
        key=_keys(path)[: shared + 1],
        depth=depth,
        n_convs=np.zeros(shared + 1, int),
        n_children=-(depth < shared).astype(int),
        n_leaves=np.full(shared + 1, -int(extended)),
        saved_tokens=twice,
    )


def _seams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _seam(row["before"], row["first"], row["sizes"])
