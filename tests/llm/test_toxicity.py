"""Restored spellings, and toxicity of held-out texts that the test makes up."""

from __future__ import annotations

import random

import pytest

from sheetmart.llm import toxicity

SCHEMA = "doc_id long, text string, toxic int, row string"
PLAIN = "the river runs past an old mill and people walk there when it is warm and the light stays long".split()
INSULTS = ["idiot", "moron", "worthless", "pathetic"]
#: Made-up disguises of the insults above.
DISGUISED = ["1d10t", "i d i o t", "m0r0n", "m.o.r.o.n", "w0rthl3ss", "p@th3t1c", "idiooooot"]


def made_up(seed, n, insults, share=0.3):
    """Made-up texts, ``share`` of them with one of ``insults`` among plain words."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        words, toxic = draw.choices(PLAIN, k=draw.randint(5, 80)), int(draw.random() < share)
        if toxic:
            words.insert(draw.randrange(len(words)), draw.choice(insults))
        rows.append((i, " ".join(words), toxic, "x"))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    odd = [(None, "idiot", 0, ""), (2000, None, 1, ""), (2001, "x", None, ""), (2002, "", 0, ""), (9, "mill", 0, ""), (9, "mill", 0, "")]
    docs = spark.createDataFrame(made_up(1, 1500, INSULTS) + odd, SCHEMA)
    return toxicity.train(docs.drop("toxic"), docs.drop("text"), toxicity.count_letters(docs))


@pytest.mark.parametrize("insults", [INSULTS, DISGUISED])
def test_held_out_texts(spark, model, insults):
    found = toxicity.score(spark.createDataFrame(made_up(2, 600, insults), SCHEMA), model).collect()
    assert len(found) == 600 and all(0 <= r["toxicity"]["score"] <= 1 for r in found)
    right = [r["toxicity"]["predicted"] == r["toxic"] for r in found]
    assert sum(right) >= 0.97 * len(right)


def test_disguises_are_restored(model):
    letters = model.letters.tolist()
    restored = {word: toxicity.restore(word, letters, {}) for word in DISGUISED}
    assert restored == dict(zip(DISGUISED, ["idiot", "idiot", "moron", "moron", "worthless", "pathetic", "idiot"], strict=True))
    for plain in ["the mill, 2 of 30!", "a hall", "", "###"]:
        assert toxicity.restore(plain, letters, {}) == plain


def test_odd_texts_have_a_score(spark, model):
    rows = [(1, None), (2, ""), (3, "the river " * 50_000), (4, "a " * 100_000), (5, "1" * 50_000 + "a"), (5, "☃ 漢字 \0"), (None, "idiot idiot")]
    found = toxicity.score(spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, toxicity int, row string"), model)
    assert found.columns == ["doc_id", "text", "row", "toxicity"]
    scores = [r["toxicity"]["score"] for r in found.collect()]
    assert len(scores) == len(rows) and scores[0] == scores[1] and scores[-1] > 0.5
    assert toxicity.score(found.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [0, 0, 0], [1, 1], [None]])
def test_missing_labels_teach_a_constant(spark, labels):
    docs = spark.createDataFrame([(i, "the old mill", label, "") for i, label in enumerate(labels)], SCHEMA)
    model = toxicity.train(docs, docs, toxicity.count_letters(docs))
    found = toxicity.score(spark.createDataFrame([(1, "a text", 0, "")], SCHEMA), model).first()["toxicity"]
    assert found["predicted"] == int(1 in labels)
