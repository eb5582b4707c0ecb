"""Periodic runs: stretches of words that repeat one and the same phrase.

A run of period q and length n is the same thing as a maximal pair at its
start: the suffixes at word s and word s + q share n - q words, differ in the
word after them, and have different words in front.  Such pairs come out of a
bottom-up walk over the LCP-interval tree of the suffixes.  Every node holds
the places below it in one list per left word, so only places with different
left words are ever paired, and none of the pairs has to be extended.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A run has at least this many words and at least so many repetitions.
MIN_WORDS = 6
MIN_REPEATS = 4
# Every run holds two places that share so many words.
SHARED = MIN_WORDS - 1
# Texts are worked on together up to this many bytes; a longer text goes alone.
CHUNK_BYTES = 2 << 20

RUNS = pa.struct([("n_words", pa.int64()),
                  ("runs", pa.list_(pa.struct([(f, pa.int64()) for f in ("start", "length", "period")]))),
                  ("collapsed", pa.string())])


def _stretches(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the stretches of consecutive numbers in an ascending array."""
    first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    return first, np.diff(np.r_[first, len(places)])


def _regions(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Word ranges outside which no run lies; no run crosses from one to another.

    Where a run has period q, the next ``SHARED`` words of each of its places
    occur again q words away.  So a stretch of m such places holds no period
    over (m + SHARED - 1) / MIN_REPEATS, and what recurs only farther away
    drops out.  Everything else is left to the suffix tree.
    """
    n = len(words) - SHARED + 1
    if n < 1:
        return
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    gram = np.zeros(n, np.uint64)
    for k in range(SHARED):
        gram = gram * np.uint64(0xD6E8FEB86659FD93) + mixed[k:k + n]
    whole = np.ones(len(words), bool)                       # places whose next words belong to one text
    for k in range(1, SHARED):
        whole[(ends - k)[ends >= k]] = False
    places = np.flatnonzero(whole[:n])
    order = places[np.argsort(gram[places], kind="stable")]
    gap = np.where(np.diff(gram[order]) == 0, np.diff(order), len(words))
    near = np.full(len(words), len(words))
    near[order] = np.minimum(np.r_[gap, len(words)], np.r_[len(words), gap])
    places = places[near[places] < len(words)]
    while len(places):
        _, sizes = _stretches(places)
        stay = near[places] <= np.repeat((sizes + SHARED - 1) // MIN_REPEATS, sizes)
        if stay.all():
            break
        places = places[stay]
    first, sizes = _stretches(places)
    yield from zip(places[first].tolist(), (places[first] + sizes + SHARED - 1).tolist())


def _suffixes(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of an integer array by prefix doubling, and the rank of every suffix."""
    rank, step = np.unique(s, return_inverse=True)[1].astype(np.int64), 1
    while True:
        key = rank * (len(s) + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(s), np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        step *= 2
        if rank[order[-1]] == len(s) - 1 or step >= len(s):
            return order, rank


def _shared_words(s: list, order: list, rank: list) -> list:
    """Words that each suffix shares with the one before it in suffix order."""
    out, same = [0] * len(s), 0
    for i, r in enumerate(rank):
        if r == 0:
            same = 0
            continue
        j = order[r - 1]
        while max(i, j) + same < len(s) and s[i + same] == s[j + same]:
            same += 1
        out[r] = same
        same = max(same - 1, 0)
    return out


def _maximal_pairs(s: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, length, distance) of the maximal pairs that are runs; the first item of ``s`` is a separator."""
    order, rank = (a.tolist() for a in _suffixes(s))
    s = s.tolist()
    shared = _shared_words(s, order, rank)

    def merge(a, b, depth):
        """Join the places of two children of one node; pairs between them share ``depth`` words."""
        big, small = (a, b) if a[2] >= b[2] else (b, a)
        far = depth // (MIN_REPEATS - 1)
        for left, places in small[3].items():
            for j in places:
                if 2 * far < len(big[3]):                   # few places are near enough: look at each
                    near = [i for i in range(max(j - far, 1), min(j + far + 1, len(s)))
                            if big[0] <= rank[i] <= big[1] and s[i - 1] != left]
                else:
                    near = [i for other, those in big[3].items() if other != left
                            for i in those[bisect_left(those, j - far):bisect_right(those, j + far)]]
                for i in near:
                    if depth + abs(i - j) >= MIN_WORDS:
                        found.append((min(i, j), depth + abs(i - j), abs(i - j)))
        for left, places in small[3].items():
            those = big[3].setdefault(left, places)
            if those is not places:
                for j in places:
                    insort(those, j)
        return min(a[0], b[0]), max(a[1], b[1]), a[2] + b[2], big[3]

    found, open_nodes = [], []                              # open nodes: shared words, places below
    for r, at in enumerate(order):
        depth = shared[r + 1] if r + 1 < len(s) else 0
        if depth < SHARED and not open_nodes:
            continue
        node = (r, r, 1, {s[at - 1]: [at]})
        while open_nodes and open_nodes[-1][0] > depth:
            above, places = open_nodes.pop()
            node = merge(places, node, above)
        if depth < SHARED:
            continue
        if open_nodes and open_nodes[-1][0] == depth:
            node = merge(open_nodes.pop()[1], node, depth)
        open_nodes.append((depth, node))
        yield from found
        found.clear()
    yield from found


def find_runs(words: np.ndarray, ends: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Runs (start, length, smallest period) in texts given as word numbers, by the text's index.

    ``words`` holds all texts one after the other and ``ends`` where each ends.
    """
    regions = list(_regions(words, ends))
    runs = defaultdict(list)
    if not regions:
        return runs
    parts, origins, mark = [], [], int(words.max()) + 1
    for a, b in regions:                                    # a separator of its own before each region
        parts += [np.array([mark]), words[a:b]]
        origins += [-1, *range(a, b)]
        mark += 1
    smallest = {}
    for start, length, period in _maximal_pairs(np.concatenate([*parts, [mark]])):
        key = origins[start], length
        smallest[key] = min(period, smallest.get(key, period))   # multiples of a period pair up as well
    starts = np.r_[0, ends]
    for (start, length), period in sorted(smallest.items(), key=lambda r: (r[0][0], r[1])):
        text = int(np.searchsorted(ends, start, side="right"))
        runs[text].append((start - int(starts[text]), length, period))
    return runs


def _collapse(texts: list[list[bytes]]) -> Iterator[dict]:
    numbers = defaultdict(count().__next__)
    sizes = np.array([len(t) for t in texts])
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
    runs = find_runs(words, np.cumsum(sizes))
    for i, text in enumerate(texts):
        kept = text
        if i in runs:
            stays = np.ones(len(text), bool)
            for start, length, period in runs[i]:
                stays[start + period:start + length] = False
            kept = [text[k] for k in np.flatnonzero(stays)]
        yield {"n_words": len(text), "runs": [dict(zip(("start", "length", "period"), r)) for r in runs[i]] if i in runs else [],
               "collapsed": b" ".join(kept).decode()}


def periodic_runs(text) -> Column:
    """Runs of a text column: struct (n_words, runs array of (start, length, period), collapsed).

    Words end at ASCII white space and are numbered from 0.  Runs have at least
    ``MIN_WORDS`` words and ``MIN_REPEATS`` repetitions of their smallest
    period, reach as far as the period holds, and are sorted by start and
    period.  ``collapsed`` is the text with each run cut down to its first
    period, words joined by one space.  A null or empty text has no word, no
    run and an empty ``collapsed``.  Rows are independent, so repeated rows and
    further columns change nothing.
    """
    @F.arrow_udf("struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def runs(texts: pa.Array) -> pa.Array:
        out, chunk, size = [], [], 0
        for t in texts:
            raw = t.as_py() or b""
            if chunk and size + len(raw) > CHUNK_BYTES:
                out += _collapse(chunk)
                chunk, size = [], 0
            chunk.append(raw.split())
            size += len(raw)
        return pa.array([*out, *(_collapse(chunk) if chunk else [])], RUNS)
    return runs((F.col(text) if isinstance(text, str) else text).cast("binary"))
