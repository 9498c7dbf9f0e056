"""SentencePiece segmentations, edit fingerprints and the corpus pipeline."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from sheetmart.llm import pieces, sketches
from sheetmart.llm.order import with_next


@pytest.fixture(scope="module")
def model():
    return pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def all_ways(word, model):
    """Every segmentation of a word with its log-probability, by trying all cuts."""
    for n in range(len(word)):
        for cuts in itertools.combinations(range(1, len(word)), n):
            parts = [word[a:b] for a, b in itertools.pairwise([0, *cuts, len(word)])]
            if all(p in model.ids or len(p) == 1 for p in parts):
                ids = [i for p in parts for i in ([model.ids[p]] if p in model.ids else [model.byte_ids[b] for b in p.encode()])]
                yield math.fsum(model.log_p.get(p, model.unknown) for p in parts), ids


def test_n_best_are_the_best_of_all_ways(model):
    for word in (" training", " übrigens", "a", " 東京x", " aaaaaaa"):
        every = sorted((score for score, _ in all_ways(word, model)), reverse=True)
        found = pieces.n_best(word, model, 6)
        assert [s for s, _ in found] == pytest.approx(every[:6])
        assert all(any(ids == other and s == pytest.approx(score) for score, other in all_ways(word, model)) for s, ids in found)


def test_texts_survive_encoding_by_each_segmentation(spark, model):
    texts = [None, "", " ", "  two  blanks ", "Hello world", "tabs\tand\r\nlines\n\n", "東京 😀 naïve", "▁ mark", "\x00", "word " * 60_000, "x" * 5000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(4, "Hello world", 1), (None, "Hello", None)]
    encoded = pieces.encode(spark.createDataFrame(rows, "doc_id long, text string, ids int"), model, n=3).select("doc_id", "text", "pieces.*")
    decoded = pieces.decode(encoded, model, name="decoded").collect()
    assert len(decoded) == len(rows)
    for r in decoded:
        assert r["decoded"] == (r["text"] or "")
        scores = [r["score"], *[o["score"] for o in r["others"]]]
        assert scores == sorted(scores, reverse=True)
        assert len({tuple(o["ids"]) for o in r["others"]} | {tuple(r["ids"])}) == len(scores)
        for other in r["others"]:
            assert b"".join(model.surface[i] for i in other["ids"]).decode() == " " + r["text"]
    best = {r["text"]: r for r in decoded}["Hello world"]
    every = sorted((a + b for (a, _), (b, _) in itertools.product(all_ways(" Hello", model), all_ways(" world", model))), reverse=True)
    assert [best["score"], *[o["score"] for o in best["others"]]] == pytest.approx(every[:3])


def test_likeness_counts_shared_paragraphs():
    draw = random.Random(11)
    lines = [f"paragraph number {i}" for i in range(80)]
    pairs = [(draw.choices(lines, k=draw.randint(0, 60)), draw.choices(lines, k=draw.randint(0, 60))) for _ in range(200)]
    pairs += [(a, a) for a, _ in pairs[:5]] + [([], []), (lines, [*lines, "one more"])]
    versions = [["\n".join(p[i]).encode() for p in pairs] for i in (0, 1)]
    joined = [(np.frombuffer(b"".join(v), np.uint8), np.cumsum([0, *map(len, v)])) for v in versions]
    prints, near = sketches.compare(joined)
    for (a, b), own, other, likeness in zip(pairs, *prints, near[:, 0], strict=True):
        both, either = Counter(a) & Counter(b), Counter(a) | Counter(b)
        assert likeness == pytest.approx(both.total() / either.total() if either else 1)
        assert (own == other) == (Counter(a) == Counter(b))


def test_edited_texts(spark):
    draw = random.Random(12)
    rows = [(i, "".join(draw.choices("ab ü😀\n", k=draw.randint(0, 200)))) for i in draw.sample(range(1000), 150)]
    rows += [(2000, None), (2001, ""), (2002, "long text " * 30_000)]
    found = {r["doc_id"]: r for r in sketches.compare_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    ordered = [(i, t or "") for i, t in sorted(rows)]
    for (doc, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[doc]["n_chars"] == len(text)
        assert found[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[doc]["near_next"] <= 1
        assert (found[doc]["near_edited"] == 1) == (found[doc]["fingerprint"] == found[doc]["edited_fingerprint"])
    assert sketches.compare_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_next_rows_with_ties_and_nulls(spark):
    rows = [(i // 3 if i % 50 else None, i) for i in range(500)]
    found = with_next(spark.createDataFrame(rows, "key long, value long"), "key", "value", "next").collect()
    assert sorted(r["value"] for r in found) == list(range(500))
    assert sorted(r["next"] for r in found) == list(range(500))


def test_pipeline_stages_keep_their_promises(spark, tmp_path):
    words = "the of and to in is that for it was with as his on be at by had this not are but from have they".split()
    german = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden".split()
    draw = random.Random(13)
    rows = [(i, " ".join(draw.choices(words if i % 2 else german, k=80)), "en" if i % 2 else "de", f"s{i % 3}") for i in range(200)]
    rows += [(1000, rows[0][1], "de", "s0"), (1001, "123 456", None, None), (1002, None, "en", "s1"), (1003, "", None, None), (None, rows[1][1] + " again", None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), 1, 2) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, language int, kept_id int")
    counts = [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        after = spark.read.parquet(f"{tmp_path}/{i}")
        assert after.columns == docs.columns
        docs = after
        counts.append(docs.count())
        if i == 2:
            assert {r["doc_id"] for r in docs.collect()} == {*range(200)}
    assert counts[1] == 202 and counts[2] == 202 and counts[3] == 200
    (tmp_path / "in").mkdir()
    docs.write.parquet(f"{tmp_path}/in/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/in").where("size(ids) > 0").count() > 0
