"""The prefix trie of conversations against one built from all their prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from sheetmart.llm import tries

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, path string, id int"


def slow_trie(rows):
    """Every node from the members of every prefix."""
    said = [(c, [(role or "", text or "") for role, text in turns or []]) for c, turns in rows if c is not None]
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in said:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((c, len(turns)))
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node])
        saved[node] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
        ends = ",".join(str(c) for c, turns in sorted(own) if turns == len(node))
        above = min(members[node[:-1]])[0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(own)[0], len(node), above, len(own), len(children[node]), leaves[node], saved[node], digest))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [1 << 19, 60, 1])
def test_trie_against_all_prefixes(spark, block):
    draw = random.Random(3)
    # Made-up turns of few different texts, so that many conversations share their first ones.
    turn = lambda: (draw.choice(["user", "assistant", None, ""]), draw.choice(["hi", "", None, "grüß", "a:b", "b"]))
    rows = [(draw.randint(-50, 10**9), [turn() for _ in range(draw.randint(0, 7))]) for _ in range(300)]
    rows += [(i, [("user", "the same")] * 3) for i in range(200, 400)] + [(None, [("user", "lost")]), (7, None), (7, []), (8, [("user", "x" * 200_000)])]
    rows.append((9, [("user", str(i)) for i in range(3000)]))
    table = spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA).repartition(5)
    found = tries.prefix_trie(table, block=block)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == slow_trie(rows)


def test_no_conversations_have_no_trie(spark):
    assert tries.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
