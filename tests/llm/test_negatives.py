"""Hard negatives against scores of all pairs, and the bounds that leave pairs out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sheetmart.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label string, slot int, rank int"


def slow_negatives(rows):
    usable = [(i, v, label) for i, v, label in rows if None not in (i, v, label) and None not in v and np.isfinite(v).all()]
    whole = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in usable]
    out = []
    for anchor, own, label in whole:
        if anchor % 10:
            continue
        ranked = sorted((-int(v @ own), i, other) for i, v, other in whole if i != anchor and len(v) == len(own))
        for positive, i, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and -80 * positive <= -100 * r[0] <= -100 * positive]
            out += [(anchor, i, rank, r[1], -positive, -r[0]) for rank, r in enumerate(near[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize(("size", "block"), [(24, 8192), (70, 7)])
def test_negatives_against_all_pairs(spark, size, block):
    draw = np.random.default_rng(9)
    centres = draw.standard_normal((6, size))
    rows = [(i, (centres[i % 6] + draw.standard_normal(size)).tolist(), "abc"[i % 3 if i % 4 else 0]) for i in range(400)]
    rows += [(i + 400, rows[i][1], "abc"[i % 3]) for i in range(40)]  # equal vectors, some under another label
    odd = [None, [], [0.0] * size, [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] * size, [1.0, 2.0]]
    rows += [(1000 + 10 * i + j, v, "a") for i, v in enumerate(odd) for j in range(2)] + [(2000, rows[0][1], None), (None, rows[0][1], "a")]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA).repartition(6)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, block=block)
    assert sorted(map(tuple, found.collect())) == slow_negatives(rows)


def test_no_anchors_have_no_negatives(spark):
    table = spark.createDataFrame([(1, [1.0], "a", 1, 1)], SCHEMA)
    assert negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_too_long_vectors_take_no_part(spark):
    rows = [(0, [1.0], "a", 1, 1), (1, [1.0], "a", 1, 1), (2, [1.0], "b", 1, 1), (3, [1e30], "b", 1, 1), (4, [1e300], "a", 1, 1)]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 65536)]


def test_bounds_hold_and_tell_most_pairs_apart():
    draw = np.random.default_rng(2)
    values = draw.standard_normal((500, 64)) * draw.choice([0.1, 1, 50], (500, 1))
    batch = pa.RecordBatch.from_pydict({"id": range(500), "label": [0] * 500, "values": values.tolist(), "anchor": [True] * 500})
    index = pa.Table.from_batches(negatives._index([batch], 256, 3))
    anchors = negatives._anchors(index.append_column("slot", index["id"]), 3)[64]
    code = np.frombuffer(b"".join(index["code"].to_pylist()), np.uint64).reshape(500, negatives.CODES, -1)
    low, high = negatives.bounds(code, np.array(index["along"].to_pylist()), index["beside"].to_numpy(), anchors)
    scores = np.array(index["values"].to_pylist()) @ anchors.values.T
    assert (low <= scores).all() and (scores <= high).all()
    lengths = np.sqrt(np.diag(scores))
    assert ((high - low) / lengths[:, None] / lengths).mean() < 0.4
