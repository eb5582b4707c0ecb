"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints link if they differ in at most ``max_bits`` bits.  Cut into
``max_bits + 1`` segments on a ring, such a pair has a segment from which every
chain of consecutive segments stays within its proportional share of the
differences: none in the first segment, at most one in the first two, and so
on.  The first two links of that chain are an equality key, with at most one
bit of the second segment flipped; the longer chains prune what shares a key
before the full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.graph import connected_components
from fleetlens.session import shared_dir

BITS = 64
SEED = 42
WORDS = 3
MAX_BITS = 3
# Fingerprints under one key are compared in blocks of this size; a larger key
# is dealt out as pairs of blocks.
BLOCK = 4096


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """SimHash of a UTF-8 text over its shingles of ``words`` words, as a signed 64-bit integer.

    A-Z count as a-z, words end at ASCII white space, repeated shingles count
    again; fewer words make one shingle and no word gives 0.
    """
    from xxhash import xxh64_intdigest
    w = text.lower().split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.dtype("<u8"))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text, words: int = WORDS) -> Column:
    """Fingerprint column (BIGINT) of a text column; a null text counts as empty."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", words) for t in texts], pa.int64())
    return fingerprints((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _segments(max_bits: int) -> list[int]:
    """Mask of each ring segment."""
    edges = np.linspace(0, BITS, max_bits + 2).astype(int).tolist()
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _keys(fp: Column, max_bits: int) -> Column:
    """All (segment, bits) keys of a fingerprint.

    Of two fingerprints that differ in one bit of the second segment, the one
    without the bit also takes the other's key.
    """
    masks, keys = _segments(max_bits), []
    for i, own in enumerate(masks):
        follower = masks[(i + 1) % len(masks)]
        part = fp.bitwiseAND(F.lit(_signed(own | follower)))
        keys.append(F.struct(F.lit(i).alias("segment"), part.alias("part")))
        for k in range(BITS):
            bit = F.lit(_signed(1 << k))
            if follower >> k & 1:
                keys.append(F.when(fp.bitwiseAND(bit) == 0, F.struct(
                    F.lit(i).alias("segment"), part.bitwiseOR(bit).alias("part"))))
    return F.array(*keys)


def _chains(max_bits: int) -> list[list[tuple[np.uint64, int]]]:
    """For each first segment, the mask and the allowed differences of each longer chain."""
    masks = _segments(max_bits)
    m = len(masks)
    return [[(np.uint64(sum(masks[(i + k) % m] for k in range(n))), n * max_bits // m) for n in range(1, m + 1)]
            for i in range(m)]


def _near(differences: np.ndarray, chain) -> np.ndarray:
    """Which differences keep within the budget of every chain, the whole ring last."""
    ok = np.ones(len(differences), dtype=bool)
    for mask, allowed in chain:
        ok &= np.bitwise_count(differences & mask) <= allowed
    return ok


def _spanning_links(fps: np.ndarray, chain) -> Iterator[tuple[int, int]]:
    """Links that hold together whatever is linked among ``fps``, at most one fewer than them."""
    left = fps
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = _near(left ^ at, chain)
            for other in left[near]:
                yield at, other
            reached += list(left[near])
            left = left[~near]


def near_fingerprints(fingerprints: DataFrame, col: str = "fp", max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints of at most ``max_bits`` differing bits.

    Not every such pair is returned, but enough of them to connect whatever is
    linked: where many fingerprints lie close together, a spanning tree.
    """
    if max_bits < 1:
        return fingerprints.select(F.col(col).alias("a"), F.col(col).alias("b")).limit(0)
    chains = _chains(max_bits)
    keyed = (fingerprints.select(F.col(col).alias("fp")).dropna().distinct()
             .select("fp", F.explode(_keys(F.col("fp"), max_bits)).alias("key")).filter("key is not null")
             .select("fp", "key.*"))
    same = Window.partitionBy("part", "segment")
    last = F.floor((F.col("n") - 1) / BLOCK).cast("int")
    blocks = (keyed.withColumn("n", F.count(F.lit(1)).over(same)).filter("n > 1")
              .withColumn("block", F.floor((F.row_number().over(same.orderBy("fp")) - 1) / BLOCK).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
              .select("fp", "segment", "part", F.least("block", "other").alias("p"),
                      F.greatest("block", "other").alias("q")))
    run = ["segment", "part", "p", "q"]

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame])
            k = frame[run].to_numpy()
            starts = np.flatnonzero(np.r_[True, (k[1:] != k[:-1]).any(axis=1)]) if len(frame) else np.zeros(1, int)
            rest = frame.iloc[starts[-1]:]                         # this run may go on in the next frame
            yield linked(frame.iloc[:starts[-1]], starts)
        if rest is not None:
            yield linked(rest, np.array([0, len(rest)]))

    def linked(frame: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        fp, segment = frame["fp"].to_numpy().view(np.uint64), frame["segment"].to_numpy()
        sizes, found = np.diff(starts), []
        twos = starts[:-1][sizes == 2]
        for i, chain in enumerate(chains):
            at = twos[segment[twos] == i]
            at = at[_near(fp[at] ^ fp[at + 1], chain)]
            found.append(np.stack([fp[at], fp[at + 1]], axis=1))
        for s, n in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
            pairs = list(_spanning_links(fp[s:s + n], chains[segment[s]]))
            found.append(np.array(pairs, dtype=np.uint64).reshape(-1, 2))
        a, b = np.concatenate(found).view(np.int64).T
        return pd.DataFrame({"a": a, "b": b})

    return blocks.repartition(*run).sortWithinPartitions(*run).mapInPandas(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates.

    Returns (id, fp BIGINT, component_id): the smallest id reachable over
    links of at most ``max_bits`` bits, the document itself included.  Null
    and empty texts have fingerprint 0 and link like any other.  Repeated
    rows each get a row; a null id never names a group, so a group of null ids
    alone has a null component.
    """
    shared_dir(docs.sparkSession)
    marked = docs.select(F.col(id_col), simhash(text, words).alias("fp")).checkpoint()
    groups = marked.groupBy("fp").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(near_fingerprints(groups, "fp", max_bits))
    joined = groups.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root"))
    names = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(joined.join(names, "root").select("fp", "component_id"), "fp").select(
        id_col, "fp", "component_id")
