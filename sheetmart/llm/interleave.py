"""Merging the Burrows-Wheeler transforms of text shards, down to a fixed depth.

The merge never compares suffixes.  It starts from the shards' suffixes listed shard by shard and
refines this interleave again and again: taking the entries in the order of the symbols before
them orders all suffixes by one symbol more.  Ranks of equal prefixes are kept along the way, so
in the end they name the intervals of suffixes with a common prefix of full depth.
"""

from __future__ import annotations

import numpy as np

#: Bytes of a shard; its own suffixes are sorted directly.
SHARD = 4096


def shard_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The rotations of one shard in the order of their first ``depth`` bytes."""
    around = np.resize(text, len(text) + depth)
    windows = np.lib.stride_tricks.sliding_window_view(around, depth)[: len(text)]
    return np.argsort(np.ascontiguousarray(windows).view(f"S{depth}")[:, 0], kind="stable")


def common_prefixes(text: np.ndarray, depth: int, shard: int = SHARD) -> np.ndarray:
    """A number for each position of ``text``, equal where ``depth`` bytes from there on are equal.

    ``text`` is cut into rings of ``shard`` bytes, so only positions whose next ``depth`` bytes lie
    in their ring have a meaning; the caller pads for that.  Byte 0 may only separate strings.
    Symbols are blocks of 4, 2 or 1 bytes, the longest that divide ``depth`` and have few enough values.
    """
    n = len(text)
    cuts = np.arange(0, n, shard)
    before = np.arange(n).reshape(1, -1)[0]
    sizes = np.minimum(cuts + shard, n) - cuts
    start, size = np.repeat(cuts, sizes), np.repeat(sizes, sizes)
    for step in (s for s in (4, 2, 1) if depth % s == 0):
        symbols = np.zeros(n, np.uint32)
        for back in range(step, 0, -1):
            symbols = symbols << np.uint32(8) | text[start + (before - start - back) % size]
        if step < 4:
            break
        values, symbols = np.unique(symbols, return_inverse=True)
        if len(values) < 1 << 16:
            break
    order = np.concatenate([a + shard_order(text[a : a + s], depth) for a, s in zip(cuts.tolist(), sizes.tolist(), strict=True)])
    transform = symbols.astype(np.uint16)[order]
    origin = np.repeat(np.arange(len(cuts), dtype=np.uint16), sizes)
    rank = np.zeros(n, np.int32)
    new = np.ones(n, bool)
    new[0] = False
    for _ in range(depth // step):
        symbol = np.empty(n, np.uint16)
        symbol[np.argsort(origin, kind="stable")] = transform
        by = np.argsort(symbol, kind="stable")
        symbol, origin, before = symbol[by], origin[by], rank[by]
        new[1:] = (symbol[1:] != symbol[:-1]) | (before[1:] != before[:-1])
        last, rank = rank[-1], np.cumsum(new, dtype=np.int32)
        if rank[-1] == last and last:
            break
    ranks = np.empty(n, np.int32)
    ranks[order] = rank[np.argsort(origin, kind="stable")]
    return ranks
