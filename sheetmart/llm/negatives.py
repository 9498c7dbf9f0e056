"""Hard negatives by exact search: one-bit codes bound every score, and only what stays open is computed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.llm.common import staged
from sheetmart.sources.tables import new_run_folder

#: Bits to which a rotated anchor is rounded for the popcounts.
PLANES = 8
#: One-bit codes of a vector, each of what the ones before leave over.
CODES = 4
#: Squared lengths from here on could overflow a score, or a hundred times one.
LONGEST = 2.0**56
#: Pairs of vectors that a task holds estimates of at once.
PAIRS = 1 << 19
INDEX_FIELDS = ["id", "label", "values", "code", "along", "beside"]


@dataclass(frozen=True)
class Anchors:
    """Up to a block of anchors of one length, rotated and rounded to bit planes."""

    slot: np.ndarray
    ids: np.ndarray
    label: np.ndarray
    values: np.ndarray
    #: anchors x planes x words
    planes: np.ndarray
    #: A rounded coordinate is ``low + step * level``; ``sums`` adds them up, ``error`` bounds the rounding.
    low: np.ndarray
    step: np.ndarray
    sums: np.ndarray
    error: np.ndarray
    square: np.ndarray


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    block: int = 8192,
    seed: int = 3,
) -> DataFrame:
    """For each anchor and each of its best positives, the most similar rows of other labels.

    A component ``x`` becomes the whole number ``floor(scale * x)``; a row's score is its inner
    product with the anchor, ties going to the smaller id.  ``anchor`` tells which rows are anchors.
    An anchor's positives are its first ``positives`` other rows of the same label; a negative
    scores between ``percent`` percent of the positive's score and that score.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null id or label, a null vector, or a null or non-finite component take no part, nor
    do vectors whose squared length is 2**56 or more, as whole numbers.  Only vectors of equal length
    have a score.  Rows with an anchor's own id are neither its positives nor its negatives; a
    repeated anchor gives its rows each time.

    Every vector is indexed by the signs of its coordinates after a random rotation and by its length
    along that code; what is left beside the code gets the next code, and the last rest its length.
    Popcounts estimate a score, and the rest can add no more than the product of two lengths; so a
    pair outside the wanted scores is left out for certain.  All other pairs are scored in whole numbers, so the result is exact.
    Anchors pass through the driver in blocks of ``block``, each against all rows.
    """
    finite = F.expr("forall(values, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("values"), anchor.alias("anchor")
    )
    rows = rows.where("id is not null and label is not null and values is not null").where(finite)
    kind = rows.schema["label"].dataType.simpleString()
    ddl = f"id long, label {kind}, values array<long>, code binary, along array<double>, beside double"
    index = staged(rows.mapInArrow(lambda batches: _index(batches, scale, seed), f"{ddl}, anchor boolean"))
    asked = staged(index.where("anchor").select("id", "label", "values").withColumn("slot", F.monotonically_increasing_id()))
    index = index.drop("anchor")
    blocks, out = -(-asked.count() // block), new_run_folder(vectors.sparkSession, "negatives")
    pair = "slot long, positive long, id long, score long"
    for i in range(max(blocks, 1)):
        own = asked.where(F.pmod(F.xxhash64("slot"), F.lit(max(blocks, 1))) == i).toArrow()
        groups = _anchors(own, seed)
        near = index.mapInArrow(lambda batches, g=groups: _search(batches, g, positives, None, percent), pair)
        best = _best(near, ["slot"], positives).toPandas()
        wanted = {int(s): part for s, part in best.groupby("slot")}
        far = index.mapInArrow(lambda batches, g=groups, w=wanted: _search(batches, g, negatives, w, percent), pair)
        found = _best(far, ["slot", "positive"], negatives)
        given = vectors.sparkSession.createDataFrame(
            pa.table({
                "slot": pa.array(best["slot"], pa.int64()),
                "positive": pa.array(best["rank"] - 1, pa.int64()),
                "positive_id": pa.array(best["id"], pa.int64()),
                "positive_score": pa.array(best["score"], pa.int64()),
            })
        )
        names = vectors.sparkSession.createDataFrame(own.select(["slot", "id"]).rename_columns(["slot", "anchor_id"]))
        found = found.join(F.broadcast(given), ["slot", "positive"]).join(F.broadcast(names), "slot")
        found.select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(f"{out}/{i}")
    return vectors.sparkSession.read.parquet(*[f"{out}/{i}" for i in range(max(blocks, 1))])


def _best(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The first ``most`` rows of each key, of the few that each task has kept."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same in every task."""
    return np.linalg.qr(np.random.default_rng((seed, size)).standard_normal((size, size)))[0]


def _by_length(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of each vector length with their vectors as a matrix."""
    lists = batch.column(column)
    sizes = np.diff(lists.offsets.to_numpy())
    for size in np.unique(sizes):
        rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
        yield rows, rows.column(column).flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, size)


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits packed into 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    room = [(0, 0)] * (packed.ndim - 1) + [(0, max(-packed.shape[-1] % 8, 8 - packed.shape[-1]))]
    return np.ascontiguousarray(np.pad(packed, room)).view(np.uint64)


def _index(batches: Iterable[pa.RecordBatch], scale: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, values in _by_length(batch, "values"):
            with np.errstate(over="ignore"):
                values = np.floor(values * scale)
                fit = (values**2).sum(axis=1) < LONGEST
            rows, values = rows.filter(pa.array(fit)), values[fit]
            rest, root = values @ rotation(values.shape[1], seed), np.sqrt(max(values.shape[1], 1))
            signs, along = [], np.zeros((len(values), CODES))
            for i in range(CODES):
                signs.append(rest > 0)
                along[:, i] = np.abs(rest).sum(axis=1) / root
                rest = rest - np.where(signs[i], 1, -1) * along[:, i, None] / root
            codes = [row.tobytes() for row in _words(np.stack(signs, axis=1))]
            lengths = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * CODES), pa.array(along.ravel()))
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            whole = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int64).ravel()))
            columns = [rows.column(0), rows.column(1), whole, pa.array(codes, pa.binary()), lengths, pa.array(np.linalg.norm(rest, axis=1)), rows.column(3)]
            yield pa.RecordBatch.from_arrays(columns, [*INDEX_FIELDS, "anchor"])


def _anchors(table: pa.Table, seed: int) -> dict[int, Anchors]:
    """The anchors of a block by the length of their vectors."""
    groups = {}
    for batch in table.combine_chunks().to_batches():
        for rows, values in _by_length(batch, "values"):
            size = values.shape[1]
            turned = values @ rotation(size, seed)
            low = turned.min(axis=1, initial=0)
            step = np.maximum((turned.max(axis=1, initial=0) - low) / ((1 << PLANES) - 1), 1e-300)
            level = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
            rounded = low[:, None] + step[:, None] * level
            planes = np.stack([_words(level >> bit & 1 == 1) for bit in range(PLANES)], axis=1)
            numbers = lambda name: rows.column(rows.schema.get_field_index(name)).to_numpy(zero_copy_only=False)
            groups[size] = Anchors(
                numbers("slot"), numbers("id"), numbers("label"), values, planes, low, step, rounded.sum(axis=1),
                np.abs(turned - rounded).sum(axis=1) / np.sqrt(max(size, 1)), (values.astype(float) ** 2).sum(axis=1),
            )
    return groups


def bounds(code: np.ndarray, along: np.ndarray, beside: np.ndarray, anchors: Anchors) -> tuple[np.ndarray, np.ndarray]:
    """Rows x anchors: numbers that the inner product certainly lies between.

    ``code`` has rows x codes x words, ``along`` rows x codes.
    """
    middle = np.zeros((len(code), len(anchors.slot)))
    for i in range(CODES):
        counts = np.zeros(middle.shape, np.int32)
        for word in range(code.shape[2]):
            for bit in range(PLANES):
                ones = np.bitwise_count(code[:, i, word, None] & anchors.planes[None, :, bit, word])
                counts += np.left_shift(ones, bit, dtype=np.int32)
        ones = np.bitwise_count(code[:, i]).sum(axis=1, dtype=np.int64)[:, None]
        dot = (2 * (anchors.low * ones + anchors.step * counts) - anchors.sums) / np.sqrt(max(anchors.values.shape[1], 1))
        middle += along[:, i, None] * dot
    # The rest stands at right angles to the last code, so only the anchor's part beside that code meets it.
    beyond = np.sqrt(np.maximum(anchors.square - np.maximum(np.abs(dot) - anchors.error, 0) ** 2, 0))
    spread = along.sum(axis=1, keepdims=True) * anchors.error + beside[:, None] * beyond
    # Floating-point numbers round off a little on the way.
    spread += 1e-9 * np.sqrt(anchors.square) * (along.sum(axis=1) + beside)[:, None] + 1e-6
    return middle - spread, middle + spread


def _search(
    batches: Iterable[pa.RecordBatch], groups: dict[int, Anchors], most: int, wanted: dict | None, percent: int
) -> Iterator[pa.RecordBatch]:
    """The best rows of a task for each anchor: of its label, or, with its positives in ``wanted``, of others."""
    kept = {size: np.zeros((4, 0), np.int64) for size in groups}
    limits = {}
    for size, anchors in groups.items():
        scores = [wanted.get(slot) for slot in anchors.slot.tolist()] if wanted is not None else []
        ranks = max((len(s) for s in scores if s is not None), default=0)
        goal = np.full((len(anchors.slot), ranks), -1, np.int64)
        for i, part in enumerate(scores):
            if part is not None:
                goal[i, part["rank"].to_numpy() - 1] = part["score"].to_numpy()
        limits[size] = goal
    for batch in batches:
        for rows, values in _by_length(batch, "values"):
            anchors = groups.get(values.shape[1])
            if anchors is None:
                continue
            ids, label = rows.column(0).to_numpy(), rows.column(1).to_numpy(zero_copy_only=False)
            code = np.frombuffer(b"".join(rows.column(3).to_pylist()), np.uint64).reshape(len(ids), CODES, -1)
            along, beside = rows.column(4).flatten().to_numpy().reshape(-1, CODES), rows.column(5).to_numpy()
            tile = max(1, PAIRS // len(anchors.slot))
            goal = limits[values.shape[1]]
            for start in range(0, len(ids), tile):
                own = slice(start, start + tile)
                low, high = bounds(code[own], along[own], beside[own], anchors)
                same = label[own, None] == anchors.label
                other = ids[own, None] != anchors.ids
                held = kept[values.shape[1]]
                if wanted is None:
                    open_ = same & other & (high >= _least_kept(held, len(anchors.slot), most))
                else:
                    # No score is below zero here: a negative positive score leaves no room under itself.
                    top = goal.max(axis=1, initial=-1)
                    bottom = np.where(goal >= 0, goal, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
                    open_ = ~same & other & (low <= top) & (high * 100 >= bottom * float(percent)) & (top >= 0)
                at, to = np.nonzero(open_)
                score = _scores(values[own], anchors.values, at, to)
                if wanted is None:
                    new = np.stack([to, np.full(len(to), -1), ids[own][at], score])
                else:
                    fits = (goal[to] >= 0) & (score[:, None] <= goal[to]) & (100 * score[:, None] >= percent * goal[to])
                    pair, rank = np.nonzero(fits)
                    new = np.stack([to[pair], rank, ids[own][at[pair]], score[pair]])
                kept[values.shape[1]] = _first(np.concatenate([held, new], axis=1), most)
    for size, held in kept.items():
        columns = [groups[size].slot[held[0]], held[1], held[2], held[3]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["slot", "positive", "id", "score"])


def _least_kept(held: np.ndarray, anchors: int, most: int) -> np.ndarray:
    """What a new score must reach: the least one kept of each anchor that has ``most`` already."""
    full = np.bincount(held[0], minlength=anchors) >= most
    least = np.full(anchors, np.inf)
    np.minimum.at(least, held[0], held[3].astype(float))
    return np.where(full, least, -np.inf)


def _scores(values: np.ndarray, others: np.ndarray, at: np.ndarray, to: np.ndarray, chunk: int = 1 << 16) -> np.ndarray:
    out = np.zeros(len(at), np.int64)
    for i in range(0, len(at), chunk):
        out[i : i + chunk] = np.einsum("ij,ij->i", values[at[i : i + chunk]], others[to[i : i + chunk]])
    return out


def _first(held: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` highest scores of each anchor and positive, smaller ids first among equals."""
    order = np.lexsort((held[2], -held[3], held[1], held[0]))
    held = held[:, order]
    new = np.flatnonzero(np.any(held[:2, 1:] != held[:2, :-1], axis=0)) + 1
    starts = np.concatenate(([0], new)).astype(np.int64)
    place = np.arange(held.shape[1]) - np.repeat(starts, np.diff(np.append(starts, held.shape[1]))) if held.shape[1] else np.zeros(0, int)
    return held[:, place < most]
