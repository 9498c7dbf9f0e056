"""Line removal, source mixing and language identification against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from sheetmart.llm import language, lines, mixing

SCHEMA = "doc_id long, text string, lang string, source string, mix int, copy int, language int, row int"


def docs_of(spark, rows):
    """Rows of (doc_id, text, lang, source), with extra columns whose names the operators use too."""
    return spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], SCHEMA)


def test_boilerplate_lines_match_exact_counts(spark):
    draw = random.Random(1)
    common = [f"this line of boilerplate has number {i}" for i in range(30)]
    rows = []
    for i in range(400):
        own = [f"a line that only document {i} has"]
        picked = [line for n, line in enumerate(common) if draw.random() < 0.2 and i % 40 < n]
        rows.append((i, "\n".join(own + picked + ["", " \t", "Log in"]), "en", f"site{i % 40}"))
    rows += [(400, None, None, None), (401, "", None, None), (402, common[29], None, None), (402, common[29], None, None)]

    sites, first = defaultdict(set), {}
    for doc, text, _, source in rows:
        for at, line in enumerate((text or "").split("\n")):
            sites[line].add(source)
            first.setdefault(line, (doc, at))
    shared = {line for line, its in sites.items() if len(its) >= 10 and line.strip()}
    assert "Log in" in shared and 3 < len(shared) < 30

    def cleaned(doc, text):
        if text is None:
            return None
        kept = [line for at, line in enumerate(text.split("\n")) if line not in shared or first[line] == (doc, at)]
        return "\n".join(kept)

    docs = docs_of(spark, rows)
    found = lines.drop_boilerplate(docs)
    assert found.columns == docs.columns
    got = sorted((r["doc_id"], r["text"] or "", r["text"] is None) for r in found.collect())
    assert got == sorted((r[0], cleaned(r[0], r[1]) or "", r[1] is None) for r in rows)
    assert lines.drop_boilerplate(docs.limit(0)).count() == 0


def test_mix_reaches_targets(spark):
    draw = random.Random(2)
    sizes = {"a": 2000, "b": 1000, "c": 300, None: 100}
    rows = [(i * 10 + n, "w " * draw.randint(5, 30), "en", s) for n, (s, k) in enumerate(sizes.items()) for i in range(k)]
    rows += [(-1, None, None, "a"), (-2, "", None, None), (None, "one two", None, "b")]
    words = defaultdict(int)
    for _, text, _, source in rows:
        words[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))

    # Raise the common level until the sources, each capped at twice its words, share 150 % of all.
    weights, total, low, high = {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(words.values()), 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        over = sum(min(2 * words[s], weights[s] * level) for s in words) > total
        low, high = (low, level) if over else (level, high)

    docs = docs_of(spark, rows)
    mixed = mixing.mix_sources(docs, name="its_mix")
    got = mixed.select("doc_id", "source", "its_mix.*").collect()
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        assert r["source_size"] == words[r["source"]]
        assert r["target"] == pytest.approx(min(2 * words[r["source"]], weights[r["source"]] * low))
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
    for r in got:
        assert taken[r["source"]] == pytest.approx(r["target"], rel=0.1)
    copies = mixing.take_copies(mixed, name="its_mix")
    assert copies.columns == docs.columns
    assert copies.count() == sum(r["copies"] for r in got)
    again = mixing.mix_sources(docs.repartition(5), name="its_mix").select("doc_id", "source", "its_mix.*")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, got))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


#: Frequent words, from which the test makes up sentences.
VOCABULARY = {
    "en": "the of and to in is that for it was with as his on be at by had this not are but from have they which you were her she there would their when been who will more".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si sin sobre este ya entre cuando todo esta ser son".split(),
}


def test_languages_on_held_out_rows(spark):
    draw = random.Random(3)
    rows = []
    for i in range(600):
        lang = ("en", "de", "es")[i % 3]
        rows.append((i, " ".join(draw.choices(VOCABULARY[lang], k=draw.randint(8, 60))), lang, None))
    docs = docs_of(spark, rows)
    model = language.train(docs.where("doc_id % 5 != 0"))
    assert model.languages == ["de", "en", "es"]
    odd = [(None, None, None, None), (-1, "", None, None), (-2, "12 + 3 !", None, None), (-3, "the and of " * 20_000, None, None)]
    found = language.identify(docs.where("doc_id % 5 = 0").unionByName(docs_of(spark, odd)), model, name="found")
    got = found.select("doc_id", "lang", "language", "found.*").collect()
    held_out = [r for r in got if r["lang"]]
    assert len(held_out) == 120 and len(got) == 124
    assert sum(r["lang"] == r["lang_pred"] for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r["score"] <= 1 and r["language"] == 3 for r in got)
    assert {r["doc_id"]: r["lang_pred"] for r in got if not r["lang"]} == {None: "und", -1: "und", -2: "und", -3: "en"}


def test_languages_without_labels(spark):
    docs = docs_of(spark, [(1, "some text", None, None)])
    for labelled in (docs, docs.limit(0)):
        found = language.identify(docs, language.train(labelled), name="found").select("found.*").first()
        assert (found["lang_pred"], found["score"]) == ("und", 0)
    one = language.train(docs_of(spark, [(1, "some text", "en", None)]))
    assert language.identify(docs, one, name="found").select("found.lang_pred").first()[0] == "en"


def test_too_many_languages_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 2)
    docs = docs_of(spark, [(i, "some text", lang, None) for i, lang in enumerate(["en", "de", "es"])])
    assert len(language.train(docs.where("lang != 'es'")).languages) == 2
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.train(docs)


def test_codewords_stay_apart():
    for n in (3, 5, 12, 40):
        code = language.codewords(n).astype(int)
        apart = (code.shape[1] - code @ code.T) / 2
        assert min(apart[i, j] for i in range(n) for j in range(i)) >= (2 if n < 6 else 4)


def test_languages_that_teach_nothing_or_one_text(spark):
    # Made-up labels: one language of empty texts, one of digits only, one of a single text in many copies.
    rows = [("", "xx"), (None, "xx"), ("12 345", "yy")] + [("der hund und die katze schlafen", "de")] * 3000
    rows += [(f"the dog and the cat sleep near number {i}", "en") for i in range(50)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), per_language=20)
    assert model.languages == ["de", "en"]
    docs = spark.createDataFrame([("the cat and the dog",), ("die katze und der hund",), ("99",)], "text string")
    assert [r["language"]["lang_pred"] for r in language.identify(docs, model).collect()] == ["en", "de", "und"]
