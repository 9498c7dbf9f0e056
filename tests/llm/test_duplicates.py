"""Near-duplicate texts and vectors, components and repeated passages against brute-force versions."""

from __future__ import annotations

import inspect
import random
import re

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from sheetmart.llm import interleave, passages, simhash, vectors
from sheetmart.llm.components import connected_components


def roots_of(nodes, links):
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(159, 200), (7, 7), (300, 300), (None, 3), (3, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    joined = [(a, b) for a, b in links if a is not None and b is not None and a != b]
    assert dict(map(tuple, found.collect())) == roots_of({n for link in joined for n in link}, joined)


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("shard", [4096, 20])
def test_simhash_links_all_close_fingerprints(spark, shard):
    draw = random.Random(4)
    rows = [(None, "a lone text"), (1000, None), (1001, ""), (1002, " \t\n"), (1003, "ONE Two"), (1003, "one two"), (1004, "Ünï cödé x y z")]
    for group in range(40):
        words = [f"w{draw.randint(0, 999)}" for _ in range(150)]
        for copy in range(draw.randint(1, 6)):
            edited = list(words)
            if copy:
                edited[draw.randrange(150)] = "changed"
            rows.append((group * 10 + copy, " ".join(edited)))
    rows.append((5000, "word " * 50_000))
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shard=shard).collect()
    prints = {text: slow_fingerprint(text) for _, text in rows}
    every = sorted(set(prints.values()))
    links = [(a, b) for a in every for b in every if a < b and (a ^ b).bit_count() <= 3]
    assert links
    root, least = roots_of(every, links), {}
    for doc, text in rows:
        if doc is not None:
            least[root[prints[text]]] = min(doc, least.get(root[prints[text]], doc))
    expected = [(doc, f"{prints[t]:016x}", least.get(root[prints[t]])) for doc, t in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_simhash_of_an_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_of_each_group_stays(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcd"]
    rows = [(7, texts[0], 1), (7, texts[0], 1), (9, texts[0], 2), (None, texts[0], 3)]
    rows += [(None, texts[1], 4), (None, texts[1], 4), (3, texts[2], 5), (3, texts[3], 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[2]) == [rows[0], rows[4], rows[6], rows[7]]


def test_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((150, 24))
    values = centres[draw.integers(0, 150, 900)] + draw.standard_normal((900, 24)) * 0.14
    label = ["a" if i % 3 else "b" for i in range(900)]
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (np.array(label)[:, None] == np.array(label))
    np.fill_diagonal(near, False)
    rows = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(values, label, strict=True))]
    bad = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24]
    rows += [(2000 + i, v, "a") for i, v in enumerate(bad)] + [(3000, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")

    exact = {r["vec_id"]: r for r in vectors.near_vectors(table, leaf=4096).collect()}
    assert len(exact) == len(rows)
    roots = roots_of(range(900), np.argwhere(near).tolist())
    for i in range(900):
        assert (exact[i]["n_links"], exact[i]["component_id"], exact[i]["kept"]) == (near[i].sum(), roots[i], roots[i] == i)
    assert all((r["n_links"], r["component_id"], r["kept"]) == (0, i, True) for i, r in exact.items() if i >= 2000)

    split = vectors.near_vectors(table, leaf=64, shard=50).where("vec_id < 900").collect()
    assert all(r["n_links"] <= near[r["vec_id"]].sum() for r in split)
    assert sum(r["n_links"] for r in split) >= 0.9 * near.sum()
    assert vectors.near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("length", [64, 768])
def test_deep_trees_keep_near_vectors_together_in_few_copies(length):
    draw = np.random.default_rng(7)
    first = draw.standard_normal((2000, length))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside = draw.standard_normal((2000, length))
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    second = 0.98 * first + np.sqrt(1 - 0.98**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    together, copies = np.zeros(2000, bool), 0
    overlap = inspect.signature(vectors.near_vectors).parameters["overlap"].default
    for tree in range(4):
        for _, rows in vectors._leaves(np.concatenate([first, second]), 10, overlap, 11 + tree, tree):
            copies += len(rows)
            inside = np.bincount(rows % 2000, minlength=2000)
            together |= inside == 2
    assert together.mean() > 0.98
    assert copies / 4000 < 10


def slow_removal(rows, size):
    """Per row: bytes, removed runs and what is left, by a set of all strings of ``size`` bytes."""
    seen, out = set(), []
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - size + 1):
            window = data[i : i + size]
            if window in seen:
                gone[i : i + size] = True
            seen.add(window)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])))).reshape(-1, 2)
        out.append((doc, len(data), [tuple(e) for e in edges.tolist()], bytes(np.frombuffer(data, np.uint8)[~gone])))
    return out


@pytest.mark.parametrize(("hot", "wide"), [(2000, 1 << 19), (3, 1 << 19), (1, 300)])
def test_repeated_passages_match_a_set_of_all_windows(spark, monkeypatch, hot, wide):
    monkeypatch.setattr(passages, "HOT", hot)
    monkeypatch.setattr(passages, "WIDE", wide)
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefgü", k=draw.randint(2, 9)))
    shared = [" ".join(word() for _ in range(draw.randint(15, 60))) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "x" * 99), (3, "x" * 101), (4, "ab" * 3000)]
    for i in range(5, 150):
        parts = [" ".join(word() for _ in range(draw.randint(0, 30)))]
        for passage in draw.sample(shared, draw.randint(0, 3)):
            a = draw.randint(0, 40)
            parts += [passage[a : a + draw.randint(80, 400)], word()]
        rows.append((i, " ".join(parts)))
    rows += [(150, rows[20][1]), (151, rows[20][1])]
    table = spark.createDataFrame(draw.sample(rows, len(rows)), "doc_id long, text string")
    found = passages.drop_repeats(table).collect()
    got = sorted((r["doc_id"], r["n_bytes"], [tuple(x) for x in r["removed"]], bytes(r["kept"])) for r in found)
    assert got == slow_removal(rows, 100)
    assert sum(len(r[2]) for r in got) > 50


def test_repeated_passages_with_odd_ids(spark):
    text = "one long passage, told again and again " * 4
    rows = [(None, text), (2, text), (2, text), (None, None)]
    found = passages.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 4
    whole = slow_removal([(2, text)], 100)[0][3]
    assert sorted(bytes(r["kept"]) for r in found) == [b"", b"", b"", whole]
    assert passages.drop_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("size", [50, 51])
def test_passages_that_differ_in_their_last_bytes_stay(spark, size):
    draw = random.Random(14)
    shared = ["".join(draw.choices("abc", k=size - 1)) for _ in range(10)]
    rows = [(i, shared[i % 10] + "".join(draw.choices("abc", k=30 + i))) for i in range(60)]
    found = passages.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"), size=size).collect()
    got = sorted((r["doc_id"], r["n_bytes"], [tuple(x) for x in r["removed"]], bytes(r["kept"])) for r in found)
    assert got == slow_removal(rows, size)


def test_known_repeats_under_one_key_stay_repeats():
    place = 5 * passages.PLACE + 7
    rows = [passages._batch(key=np.array([3]), content=np.array([c]), doc=np.array([c]), place=np.array([place | passages.REPEAT])) for c in (1, 2)]
    found = [tuple(r.values()) for batch in passages._sort_out(rows) for r in batch.to_pylist()]
    assert found == [(1, place, 3, True), (2, place, 3, True)]


def test_merged_transforms_name_common_prefixes():
    draw = np.random.default_rng(7)
    pieces = draw.integers(1, 4, (6, 300), np.uint8)
    text = np.concatenate([np.append(pieces[i], 0) for i in draw.integers(0, 6, 40)]).astype(np.uint8)
    text = np.resize(text, 301 * 39)
    ranks = interleave.common_prefixes(text, 100, 301)
    places = [a * 301 + i for a in range(39) for i in range(200)]
    windows = [text[p : p + 100].tobytes() for p in places]
    assert len(set(zip(ranks[places].tolist(), windows, strict=True))) == len(set(windows)) == len(set(ranks[places].tolist()))
