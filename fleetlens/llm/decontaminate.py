"""Benchmark items that occur in training documents, with small changes.

An item may differ from a passage by a share of its length.  Cut into one
piece more than that error budget, at least one piece of it must occur
unchanged.  All pieces are looked up in one pass over a text, and around each
hit the edit distance between the item and the passage is taken with Myers'
bit-parallel recurrence.
"""

from __future__ import annotations

from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ERROR_SHARE = 0.06
# Shorter items must occur unchanged, as whole words; a small change would make another common phrase of them.
MIN_CHARS = 40
# One or two words are no leak.
MIN_WORDS = 3
# Items are sent to the executors in blocks of about this many characters.
BLOCK_CHARS = 4_000_000


def plain(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def myers(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of the pattern to any part of the text, and where that part ends."""
    m = len(pattern)
    if not m:
        return 0, 0
    at: dict[str, int] = {}
    for i, c in enumerate(pattern):
        at[c] = at.get(c, 0) | 1 << i
    full, last = (1 << m) - 1, 1 << m - 1
    up, down, distance = full, 0, m
    best, end = m, 0
    for j, c in enumerate(text, 1):
        eq = at.get(c, 0)
        x = eq | down
        d = ((eq & up) + up ^ up) | eq
        rise, fall = down | ~(d | up) & full, up & d
        if rise & last:
            distance += 1
        elif fall & last:
            distance -= 1
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(x | rise) & full, rise & x
        if distance < best:
            best, end = distance, j
    return best, end


class ItemIndex:
    """Pieces of a block of benchmark items."""

    def __init__(self, items: list[tuple], max_error_share: float):
        self.items = [(i, t, int(len(t) * max_error_share) if len(t) >= MIN_CHARS else 0) for i, t in items]

    def __getstate__(self):
        return {"items": self.items}

    @cached_property
    def pieces(self):
        from ahocorasick import Automaton
        found: dict[str, list] = {}
        for n, (_, text, budget) in enumerate(self.items):
            edges = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(edges, edges[1:]):
                found.setdefault(text[a:b], []).append((n, b))
        index = Automaton()
        for piece, where in found.items():
            index.add_word(piece, where)
        index.make_automaton()
        return index

    def matches(self, text: str | None) -> list[tuple]:
        """(item, distance, end) of every item within its budget, at its best place."""
        text, best, checked = plain(text), {}, {}
        if not self.items:
            return []
        for last, where in self.pieces.iter(text):
            for n, piece_end in where:
                _, item, budget = self.items[n]
                start = last + 1 - piece_end                      # where the item would begin
                if abs(start - checked.get(n, -1 << 60)) <= budget // 2:
                    continue                                       # its window was checked with room to spare
                if len(item) < MIN_CHARS and (text[start - 1:start].isalnum() or text[last + 1:last + 2].isalnum()):
                    continue
                checked[n] = start
                a = max(0, start - 2 * budget)
                distance, end = myers(item, text[a:start + len(item) + 2 * budget])
                if distance <= budget and distance < best.get(n, (budget + 1,))[0]:
                    best[n] = distance, a + end
        return [(self.items[n][0], d, e) for n, (d, e) in sorted(best.items())]


def leaked_items(text, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text",
                 max_error_share: float = MAX_ERROR_SHARE) -> Column:
    """Column of the benchmark items found in a text column.

    An array of (item_id, distance, end): the edit distance at the item's best
    place and where that ends, both in characters of the text in lower case
    with single spaces.  Items under ``MIN_CHARS`` characters must occur unchanged
    and as whole words.  Those under ``MIN_WORDS`` words are left out, as are null
    ones; a null or empty text holds none.  A benchmark of any size is
    worked off in blocks, each sent to the executors on its own.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_id).cast("long").alias("i"), F.col(item_text).alias("t")).dropna(subset=["t"])
    blocks, block, size = [], [], 0
    for row in items.distinct().orderBy("i", "t").toLocalIterator():
        if (t := plain(row.t)).count(" ") < MIN_WORDS - 1:
            continue
        block.append((row.i, t))
        size += len(t)
        if size >= BLOCK_CHARS:
            blocks.append(block)
            block, size = [], 0
    found = [_finder(spark.sparkContext.broadcast(ItemIndex(b, max_error_share)))(text) for b in [*blocks, block]]
    return F.concat(*found) if len(found) > 1 else found[0]


def _finder(index):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<item_id:long, distance:int, end:int>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("item_id", "distance", "end"), m)) for m in index.value.matches(t.as_py())]
                         for t in texts], kind)
    return find
