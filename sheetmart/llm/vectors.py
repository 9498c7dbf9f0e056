"""Embedding near-duplicates: a forest of random-projection trees with overlapping leaves."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.common import by_block, meeting_blocks, runs, staged
from sheetmart.llm.components import connected_components


def near_vectors(
    vectors: DataFrame,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    least: float = 0.98,
    trees: int = 4,
    leaf: int = 1024,
    overlap: float = 0.1,
    shard: int = 2048,
    seed: int = 11,
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Vectors with equal labels are linked at a cosine of ``least`` or more, computed in double
    precision.  ``n_links`` counts the links to rows with other ids, ``component_id`` is the smallest id
    that links reach, and the row with that id is ``kept``.  Null, empty and zero vectors, vectors
    with null or non-finite components, and null labels link with nothing.  Rows with equal id
    share a result, in which the links of all of them count; a null id links with nothing.  Vectors of different lengths never link.

    Each tree halves the unit vectors again and again along random directions, until a label's
    largest leaves hold about ``leaf``; a vector within ``overlap`` of a split goes to both sides.
    That distance is in units of how far unit vectors of their length spread along a direction, so
    about 8% of them do, however long they are: ten splits and four trees make nine copies of each.
    Only vectors that share a leaf are compared, large leaves in shards, all against all.  A pair
    is missed only if every tree parts it; the tests measure recall against all pairs.
    """
    unit = F.expr("transform(vector, x -> cast(x as double))")
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    finite = F.expr("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)).where(finite)
    usable = usable.select("id", "label", unit.alias("vector"))
    largest = usable.groupBy("label").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    depth = max(0, int(np.ceil(np.log2(max(largest, 1) / leaf))))

    kind = rows.schema["label"].dataType.simpleString()
    id_kind = rows.schema["id"].dataType.simpleString()

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = np.diff(lists.offsets.to_numpy())
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                units, norms = _unit(rows.column(2), int(size))
                rows, units = rows.filter(pa.array(norms > 0)), units[norms > 0]
                leaves = [leaf for tree in range(trees) for leaf in _leaves(units, depth, overlap, seed + tree, tree)]
                of = np.concatenate([at for _, at in leaves] or [np.zeros(0, np.int64)])
                names = np.repeat([name for name, _ in leaves], [len(at) for _, at in leaves]).astype(np.int64)
                order = np.argsort(of, kind="stable")
                ends = np.searchsorted(of[order], np.arange(len(units) + 1)).astype(np.int32)
                homes = pa.ListArray.from_arrays(pa.array(ends), pa.array(names[order]))
                columns = [rows.column(0), rows.column(1), rows.column(2), homes]
                yield pa.RecordBatch.from_arrays(columns, ["id", "label", "vector", "leaves"])

    placed = usable.mapInArrow(place, f"id {id_kind}, label {kind}, vector array<double>, leaves array<long>")
    copies = placed.withColumn("leaf", F.explode("leaves")).withColumn("size", F.size("vector"))
    blocked = by_block(meeting_blocks(copies, ["label", "size", "leaf"], "id", shard).withColumn("leaf", F.col("block.leaf")))
    found = blocked.mapInArrow(lambda b: _compare(b, least), f"id {id_kind}, n long, a {id_kind}")
    found = staged(found.groupBy("id", "a").agg(F.sum("n").alias("n")))
    roots = connected_components(found, "id", "a")
    counts = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    links = counts.join(roots, counts["id"] == roots["node"]).select("id", "n_links", "root")
    out = rows.select(F.col("id").alias("vec_id")).join(links, F.col("vec_id") == F.col("id"), "left")
    component = F.coalesce("root", "vec_id").alias("component_id")
    kept = F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component, kept)


def _unit(lists: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    values = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    scale = np.abs(values).max(axis=1, initial=0, keepdims=True)  # squares neither overflow nor vanish
    values = np.divide(values, scale, out=np.zeros_like(values), where=scale > 0)
    norms = np.linalg.norm(values, axis=1)
    return np.divide(values, norms[:, None], out=np.zeros_like(values), where=norms[:, None] > 0), norms


def _leaves(units: np.ndarray, depth: int, overlap: float, seed: int, tree: int) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves of one tree with the rows in each; all batches and tasks use the same splits."""
    todo = [(1, np.arange(len(units)))]
    while todo:
        node, rows = todo.pop()
        if node >> depth:
            yield tree << 48 | node, rows
            continue
        way = np.random.default_rng((seed, node, units.shape[1])).standard_normal(units.shape[1])
        along = units[rows] @ (way / np.linalg.norm(way))
        both = overlap / np.sqrt(units.shape[1])
        todo += [(2 * node, rows[along < both]), (2 * node + 1, rows[along >= -both])]


def tie(tied: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of ``a`` and ``b``, pair by pair; ``tied`` holds the first member of each one's group."""
    while True:
        a, b = tied[a], tied[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(tied, np.maximum(a, b), np.minimum(a, b))
        while (tied[tied] != tied).any():
            tied[:] = tied[tied]


def _compare(batches: Iterable[pa.RecordBatch], least: float, tile: int = 256) -> Iterator[pa.RecordBatch]:
    """Per vector of a block, the number of its new links and one id for all that these tie together.

    A pair that also shares an earlier leaf is counted there and not here.
    """
    for run in runs(batches):
        ids, leaf = run.column("id").to_numpy(), run.column("leaf")[0].as_py()
        part = run.column("part").to_numpy()
        lists = run.column("vector").combine_chunks()
        units, _ = _unit(lists, len(lists[0]))
        homes = run.column("leaves").combine_chunks()
        sizes = np.diff(homes.offsets.to_numpy())
        earlier = np.full((len(ids), sizes.max()), -1, np.int64)
        earlier[np.arange(sizes.max()) < sizes[:, None]] = homes.flatten().to_numpy()
        earlier[earlier >= leaf] = -1
        counts, tied = np.zeros(len(ids), np.int64), np.arange(len(ids))
        across = part.any()
        for start in range(0, len(ids), tile):
            own = slice(start, start + tile)
            near = units[own] @ units.T >= least
            near &= ids[own, None] != ids
            if across:
                near &= part[own, None] != part
            a, b = np.nonzero(near)
            a += start
            for column in earlier.T:
                shared = (column[a, None] == earlier[b]).any(axis=1) & (column[a] >= 0)
                a, b = a[~shared], b[~shared]
            counts += np.bincount(a, minlength=len(ids))
            tie(tied, a, b)
        some = counts > 0
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(counts[some]), pa.array(ids[tied[some]])], ["id", "n", "a"])
