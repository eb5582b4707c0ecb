"""Passages that repeat across documents, removed from all but the first.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id.  Every such string holds an anchor: of the short
strings inside it, the one with the smallest hash, wherever it occurs.  So two
documents that share a passage share an anchor in it.

1. Anchors are compared by hash; most occur once and are done with.
2. The bytes around each repeated anchor are brought together.  What extends
   it to either side is put in suffix order by a merge sort whose comparisons
   take logarithmic time: prefix polynomial hashes and binary search give the
   common extension of two suffixes.  Neighbours in that order tell which
   strings are equal, checked on the bytes themselves.
3. An anchor at very many places would overfill one task.  Its surroundings are
   put in suffix order batch by batch; the strings of each batch's smallest
   document then meet those of other batches, string by string.
4. The covered spans are cut from the texts.

Copies inside one batch are settled there, so a passage that very many
documents share sends one row per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.ragged import offsets

LENGTH = 50
ANCHOR = 28
BEFORE = LENGTH - ANCHOR                 # how far a string may start before its anchor
AROUND = BEFORE + LENGTH
BATCH_BYTES = 4_000_000
# Text whose anchors are compared in one group; the number of groups follows the data.
GROUP_BYTES = 24_000_000
# The bytes around anchors take more room than the anchors, so they get more groups.
SPAN_GROUPS = 5
# From so many places on, an anchor's surroundings are not brought together in one group.
HOT_PLACES = 200_000
# Text in which such anchors are looked for, at least.
HOT_BYTES = 16_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
PLACES = "doc long, at int"
SPANS = "doc long, start int, end int"


def _slide(op: Callable, x: np.ndarray, width: int) -> np.ndarray:
    """``op`` over every ``width`` neighbours, by doubling."""
    size = 1
    while size * 2 <= width:
        x, size = op(x[:-size], x[size:]), size * 2
    return op(x[:len(x) - width + size], x[width - size:])


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all anchors of texts laid end to end; ``starts`` also has the total length."""
    n = len(data)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = np.ndarray((n - 7,), np.dtype("<u8"), np.ascontiguousarray(data), 0, (1,))
    h = np.zeros(n - ANCHOR + 1, np.uint64)
    for k in (0, 8, 16, ANCHOR - 8):
        h = (h ^ words[k:k + len(h)]) * BASE
        h ^= h >> np.uint64(29)
    inside = np.ones(n + 1, dtype=bool)                       # a string may start here without leaving its text
    for a, b in zip(starts[:-1], starts[1:]):
        inside[max(a, b - LENGTH + 1):b] = False
    low = np.where(inside[:n - LENGTH + 1], _slide(np.minimum, h, BEFORE + 1), np.uint64(0))
    low = np.concatenate([np.zeros(BEFORE, np.uint64), low, np.zeros(BEFORE, np.uint64)])
    at = np.flatnonzero(_slide(np.maximum, low, BEFORE + 1) == h)
    return at, h[at]


def suffix_order(group: np.ndarray, hashes: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``data`` by group, then bytes, and what each shares with the row before.

    ``hashes`` are the rows' prefix hashes.  Runs of each group are merged
    pairwise; the place of an element in the other run is found by binary
    search, for all elements at once.
    """
    order = np.argsort(group, kind="stable")
    sizes = np.diff(np.r_[np.flatnonzero(np.r_[True, np.diff(group[order]) != 0]), len(order)])
    size = np.repeat(sizes, sizes)
    first = np.repeat(offsets(sizes)[:-1], sizes)
    place = np.arange(len(order)) - first
    width = 1
    while len(sizes) and width < sizes.max():
        active = np.flatnonzero(size > width)
        run = place[active] // width
        other = first[active] + (run ^ 1) * width
        low = np.minimum(other, first[active] + size[active])
        high = np.minimum(other + width, first[active] + size[active])
        begin, own = low.copy(), order[active]
        while (open_ := low < high).any():
            k = np.flatnonzero(open_)
            middle = (low[k] + high[k]) // 2
            step = _compare(order[middle], own[k], hashes, data)
            before = (step < 0) | ((step == 0) & (run[k] % 2 == 1))    # equal rows keep their order
            low[k] = np.where(before, middle + 1, low[k])
            high[k] = np.where(before, high[k], middle)
        target = first[active] + run // 2 * 2 * width + place[active] % width + low - begin
        merged = order.copy()
        merged[target] = own
        order, width = merged, width * 2
    shared = np.zeros(len(order), np.int64)
    if len(order) > 1:
        same = data[order[1:]] == data[order[:-1]]
        exact = np.where(same.all(axis=1), data.shape[1], same.argmin(axis=1))
        shared[1:] = np.where(np.diff(group[order]) == 0, exact, -1)
    if len(order):
        shared[0] = -1
    return order, shared


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every prefix of every row."""
    out = np.zeros((len(data), data.shape[1] + 1), np.uint64)
    for k in range(data.shape[1]):
        out[:, k + 1] = out[:, k] * BASE + data[:, k] + np.uint64(1)
    return out


def row_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every row of bytes."""
    data = np.pad(data, ((0, 0), (0, -data.shape[1] % 8)))
    out = np.full(len(data), data.shape[1], np.uint64)
    for word in np.ascontiguousarray(data).view("<u8").T:
        out = (out ^ word) * BASE
        out ^= out >> np.uint64(29)
    return out * BASE ^ out >> np.uint64(32)


def in_earlier(around: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows a smaller document also has, byte for byte, and a hash of every row."""
    kind = row_hashes(around)
    order = np.lexsort((doc, kind))
    new = np.r_[True, np.diff(kind[order]) != 0][:len(order)]
    first = np.empty_like(order)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = np.flatnonzero(doc > doc[first])
    out = np.zeros(len(doc), dtype=bool)
    out[later] = (around[later] == around[first[later]]).all(axis=1)
    return out, kind


def _compare(a: np.ndarray, b: np.ndarray, hashes: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Sign of row a against row b; their common extension is found by binary search on prefix hashes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), data.shape[1])
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes[a, middle] == hashes[b, middle]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    at = np.minimum(low, data.shape[1] - 1)
    return np.where(low == data.shape[1], 0, np.sign(data[a, at].astype(int) - data[b, at]))


def equal_strings(around: np.ndarray, before: np.ndarray, after: np.ndarray,
                  doc: np.ndarray, group: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each distance of a string's start before its anchor: that distance, the rows, and the smallest document with the same string.

    ``around`` holds ``BEFORE`` bytes before and ``LENGTH`` from each anchor on,
    of which ``before`` and ``after`` lie inside the text.
    """
    right = np.ascontiguousarray(around[:, BEFORE:])
    left = np.ascontiguousarray(around[:, :BEFORE][:, ::-1])
    ranks = []
    for side in (left, right):
        order, shared = suffix_order(group, prefix_hashes(side), side)
        ranks.append((order, shared))
    for back in range(BEFORE + 1):
        kind = np.zeros(len(doc), np.int64)
        for (order, shared), need in zip(ranks, (back, LENGTH - back)):
            number = np.empty(len(doc), np.int64)
            number[order] = np.cumsum(shared < need)
            kind = kind * (len(doc) + 1) + number
        whole = np.flatnonzero((before >= back) & (after >= LENGTH - back))
        by = whole[np.lexsort((doc[whole], kind[whole]))]
        new = np.r_[True, np.diff(kind[by]) != 0] if len(by) else np.zeros(0, bool)
        yield back, by, doc[by][np.flatnonzero(new)][np.cumsum(new) - 1] if len(by) else doc[:0]


def covered(group: np.ndarray, around: np.ndarray, before: np.ndarray, after: np.ndarray,
            doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last start, relative to the anchor, of the strings that an earlier document also has; (1, 0) for none."""
    lowest, highest = np.full(len(doc), 1), np.full(len(doc), -LENGTH)
    for back, by, least in equal_strings(around, before, after, doc, group):
        hit = by[least < doc[by]]
        lowest[hit] = np.minimum(lowest[hit], -back)
        highest[hit] = np.maximum(highest[hit], -back)
    return lowest, highest


def compress(data: bytes) -> bytes:
    """Shuffled texts take about half the room of Spark's own compression."""
    from zstandard import ZstdCompressor
    return ZstdCompressor(7).compress(data)


def decompress(data: bytes) -> bytes:
    from zstandard import ZstdDecompressor
    return ZstdDecompressor().decompress(data)


def _pack(texts: pa.Array) -> pa.Array:
    return pa.array([compress(t.as_py() or b"") for t in texts], pa.binary())


def _packed_texts(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Ids and packed texts of all documents.

    Finding the spans and cutting them both join this; as the rows are the
    same, Spark shuffles them once.
    """
    return docs.select(id_col, F.arrow_udf(_pack, "binary")(F.col(text).cast("binary")).alias("packed"))


def _planes(x: np.ndarray) -> bytes:
    """32-bit integers with their high bytes together, which compress well."""
    return np.ascontiguousarray(x.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unplaned(x: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, ...]]:
    """Rows in groups of about ``BATCH_BYTES`` of text; the text is the second column."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            rows.append(row)
            size += len(row[1])
            if size >= BATCH_BYTES:
                yield tuple(zip(*rows))
                rows, size = [], 0
    if rows:
        yield tuple(zip(*rows))


def _settled(doc: np.ndarray, *values: np.ndarray) -> tuple:
    """Results known before the groups meet, as a packed row of their own."""
    return (-1 - int(doc[0]) % (1 << 40), doc.astype("<i8").tobytes(), *map(_planes, values))


def _records(columns: list, names: list[str], kinds: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _grouped(send: Callable, settle: Callable, docs: DataFrame, groups: int, out: str) -> DataFrame:
    """Send packed rows to numbered groups and settle each group.

    ``send`` yields (group, packed columns...); negative groups hold results
    already, which pass through.  ``settle`` takes a group's rows and yields
    result columns, the first of them document ids.
    """
    names = [x.split()[0] for x in out.split(", ")]
    kinds = [pa.int64(), *[pa.int32()] * (len(names) - 1)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _batches(batches):
            rows = [(*r, *[None] * (5 - len(r))) for r in send(*columns)]
            if rows:
                yield _records(list(zip(*rows)), ["g", "c0", "c1", "c2", "c3"], [pa.int64(), *[pa.binary()] * 4])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []

        def result():
            for columns in settle(rows):
                yield _records(columns, names, kinds)
        for batch in batches:
            for g, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                if g < 0:
                    yield _records([np.frombuffer(packed[0], "<i8"), *(_unplaned(p).astype(np.int32)
                                                                       for p in packed[1:len(names)])], names, kinds)
                    continue
                if g != now and rows:
                    yield from result()
                    rows = []
                now = g
                rows.append(packed)
        if rows:
            yield from result()
    packed = docs.mapInArrow(pack, "g long, c0 binary, c1 binary, c2 binary, c3 binary")
    return packed.repartition(F.col("g")).sortWithinPartitions("g").mapInArrow(unpack, out)


def _joined(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each document with those that touch made one; in order of place within a document."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    text = np.cumsum(np.r_[0, np.diff(doc) != 0]) << 33
    reach = np.maximum.accumulate(text + end)
    first = np.flatnonzero(np.r_[True, (text + start)[1:] > reach[:-1]])
    return doc[first], start[first], (reach - text)[np.r_[first[1:], len(doc)] - 1]


def _repeated_anchors(docs: DataFrame, groups: int) -> DataFrame:
    """Places of the anchors that occur more than once, by document."""
    def send(ids, texts):
        ids, starts = np.array(ids), offsets([len(t) for t in texts])
        at, h = anchors(np.frombuffer(b"".join(texts), np.uint8), starts)
        text = np.searchsorted(starts, at, side="right") - 1
        doc, place = ids[text], at - starts[text]
        _, one, which, n = np.unique(h, return_index=True, return_inverse=True, return_counts=True)
        again = n[which] > 1
        if again.any():
            yield _settled(doc[again], place[again])
        one = np.sort(one)                                       # one of each goes out, to tell other batches
        group = (h[one] >> np.uint64(32)) % np.uint64(groups)
        for g in np.unique(group):
            k = one[group == g]
            runs = np.flatnonzero(np.r_[True, np.diff(text[k]) != 0])
            yield (int(g), _planes(h[k] & np.uint64(0xFFFFFFFF)), _planes(place[k]),
                   doc[k][runs].astype("<i8").tobytes(), _planes(np.diff(np.r_[runs, len(k)])))

    def settle(rows):
        h, place = (np.concatenate([_unplaned(r[i]) for r in rows]) for i in (0, 1))
        doc = np.concatenate([np.repeat(np.frombuffer(r[2], "<i8"), _unplaned(r[3])) for r in rows])
        order = np.argsort(h, kind="stable")
        same = np.diff(h[order]) == 0
        again = order[np.r_[False, same] | np.r_[same, False]]
        yield doc[again], place[again].astype(np.int32)
    return _grouped(send, settle, docs, groups, PLACES)


def _hot_anchors(texts: DataFrame, total: int) -> np.ndarray:
    """Sorted hashes of the anchors at ``HOT_PLACES`` places or more.

    They are estimated from a share of the documents: they only decide how
    rows are dealt out, not what is found.
    """
    share = max(1, min(HOT_PLACES // 100, total // HOT_BYTES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _batches(batches):
            data = np.frombuffer(b"".join(found), np.uint8)
            at, _ = anchors(data, offsets([len(t) for t in found]))
            h, n = np.unique(row_hashes(data[np.add.outer(at, np.arange(ANCHOR))]), return_counts=True)
            yield _records([h.view(np.int64), n], ["h", "n"], [pa.int64(), pa.int64()])
    hot = (texts.filter(F.pmod(F.xxhash64("doc"), F.lit(share)) == 0).mapInArrow(count, "h long, n long")
           .groupBy("h").agg(F.sum("n").alias("n")).filter(F.col("n") * share >= HOT_PLACES).select("h").toPandas())
    return np.sort(hot["h"].to_numpy(np.int64).view(np.uint64))


def _strings(around: np.ndarray, rows: np.ndarray, backs: np.ndarray) -> np.ndarray:
    """The strings that start ``backs`` bytes before the anchors of ``rows``."""
    return around[rows[:, None], (BEFORE - backs)[:, None] + np.arange(LENGTH)]


def _turned(doc: np.ndarray) -> bytes:
    return compress(np.ascontiguousarray(doc.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes())


def _repeated_spans(docs: DataFrame, groups: int, hot: np.ndarray) -> DataFrame:
    """Spans that earlier documents also have, from packed texts with the places of their repeated anchors, if any."""
    def send_strings(around, before, after, doc, place, anchor):
        """Settle hot anchors within the batch, and send each string of its smallest document to the group of its hash."""
        low, high = np.full(len(doc), 1), np.full(len(doc), -LENGTH)
        rows, backs = [], []
        for back, by, least in equal_strings(around, before, after, doc, np.unique(anchor, return_inverse=True)[1]):
            hit, own = by[least < doc[by]], by[least == doc[by]]
            low[hit], high[hit] = np.minimum(low[hit], -back), np.maximum(high[hit], -back)
            rows.append(own)
            backs.append(np.full(len(own), back))
        hit = low <= high
        if hit.any():
            yield _settled(*_joined(doc[hit], (place + low)[hit], (place + high + LENGTH)[hit]))
        rows, backs = np.concatenate(rows), np.concatenate(backs)
        group = np.empty(len(rows), np.int64)
        for i in range(0, len(rows), 100_000):
            k = slice(i, i + 100_000)
            group[k] = (row_hashes(_strings(around, rows[k], backs[k])) >> np.uint64(32)) % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        for k in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else ():
            yield (groups + int(group[k[0]]), compress(_strings(around, rows[k], backs[k]).tobytes()),
                   _turned(doc[rows[k]]), _planes(place[rows[k]] - backs[k]))

    def send(*columns):
        rows = [row for row in zip(*columns) if row[2]]
        if not rows:
            return
        ids, texts, places = zip(*rows)
        texts = [decompress(t) for t in texts]
        data = [np.pad(np.frombuffer(t, np.uint8), (BEFORE, LENGTH)) for t in texts]
        counts = [len(p) for p in places]
        around = np.concatenate([d[np.add.outer(np.array(p, dtype=int), np.arange(AROUND))]
                                 for d, p in zip(data, places)])
        place, doc = np.concatenate([np.array(p, dtype=np.int64) for p in places]), np.repeat(np.array(ids), counts)
        after = np.minimum(np.repeat([len(t) for t in texts], counts) - place, LENGTH)
        before = np.minimum(place, BEFORE)
        # Equal surroundings in a later document of this batch are covered as a whole.
        later, _ = in_earlier(np.column_stack([around, before, after]).astype(np.uint8), doc)
        if later.any():
            yield _settled(*_joined(doc[later], (place - before)[later], (place + after)[later]))
        left = np.flatnonzero(~later)
        anchor = row_hashes(around[left, BEFORE:BEFORE + ANCHOR])
        if len(hot) and (many := np.isin(anchor, hot)).any():
            k = left[many]
            yield from send_strings(around[k], before[k], after[k], doc[k], place[k], anchor[many])
            left, anchor = left[~many], anchor[~many]
        group = (anchor >> np.uint64(32)) % np.uint64(groups)
        for g in np.unique(group):
            k = left[group == g]
            yield (int(g), compress(np.ascontiguousarray(around[k]).tobytes()),
                   _turned(doc[k]), _planes(place[k]), _planes(after[k]))

    def settle(rows):
        strings = rows[0][3] is None                             # of hot anchors; they have groups of their own
        around = np.concatenate([np.frombuffer(decompress(r[0]), np.uint8).reshape(-1, LENGTH if strings else AROUND)
                                 for r in rows])
        doc = np.concatenate([np.ascontiguousarray(np.frombuffer(decompress(r[1]), np.uint8).reshape(8, -1).T)
                              .view("<i8").ravel() for r in rows])
        if strings:
            start = np.concatenate([_unplaned(r[2]) for r in rows]).astype(np.int64)
            later, _ = in_earlier(around, doc)
            yield _joined(doc[later], start[later], start[later] + LENGTH)
            return
        place, after = (np.concatenate([_unplaned(r[i]) for r in rows]).astype(np.int64) for i in (2, 3))
        before = np.minimum(place, BEFORE)
        later, kind = in_earlier(np.column_stack([around, before, after]).astype(np.uint8), doc)
        yield _joined(doc[later], (place - before)[later], (place + after)[later])
        # What is left matters only where one anchor has different surroundings.
        group = np.unique(row_hashes(around[:, BEFORE:BEFORE + ANCHOR]), return_inverse=True)[1]
        left = np.flatnonzero(~later)
        least, most = np.full(len(doc), kind.max()), np.zeros(len(doc), np.uint64)
        np.minimum.at(least, group[left], kind[left])
        np.maximum.at(most, group[left], kind[left])
        k = left[(least < most)[group[left]]]
        low, high = covered(group[k], around[k], before[k], after[k], doc[k])
        hit = low <= high
        yield _joined(doc[k][hit], (place[k] + low)[hit], (place[k] + high + LENGTH)[hit])
    return _grouped(send, settle, docs, groups, SPANS)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of every document that go, as (id, start array<int>, end array<int>).

    Spans are in bytes of the UTF-8 text and may overlap; documents without
    any are left out, as are null texts and null ids.  Ids are whole numbers;
    rows of one id count as one document, so they remove nothing from each other.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text).cast("binary").alias("data"))
    texts = texts.filter(F.col("doc").isNotNull() & (F.length("data") >= LENGTH))
    total = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    groups = total // GROUP_BYTES + 1
    places = _repeated_anchors(texts, groups).groupBy(F.col("doc").alias(id_col)).agg(F.collect_set("at").alias("at"))
    # A left join, because an inner one would leave out null ids before the shuffle, which could then not be shared.
    spans = _repeated_spans(_packed_texts(docs, id_col, text).join(places, id_col, "left"), groups * SPAN_GROUPS,
                            _hot_anchors(texts, total))
    return (spans.groupBy(F.col("doc").alias(id_col))
            .agg(F.collect_list("start").alias("start"), F.collect_list("end").alias("end")))


def cut_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without its spans: id, ``kept`` (BINARY), n_bytes, n_removed, n_spans.

    ``n_spans`` counts maximal removed runs.  A null text counts as empty.
    """
    @F.arrow_udf("struct<kept:binary, n_bytes:long, n_removed:long, n_spans:long>")
    def cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        out = []
        for t, a, b in zip(texts, starts, ends):
            t, a = decompress(t.as_py()), a.as_py()
            if not a:
                out.append((t, len(t), 0, 0))
                continue
            steps = np.zeros(len(t) + 1, np.int64)
            np.add.at(steps, a, 1)
            np.add.at(steps, b.as_py(), -1)
            keep = np.cumsum(steps[:-1]) == 0
            runs = int((~keep & np.r_[True, keep[:-1]]).sum())
            out.append((np.frombuffer(t, np.uint8)[keep].tobytes(), len(t), int((~keep).sum()), runs))
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*out)) or [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["kept", "n_bytes", "n_removed", "n_spans"])
    return (_packed_texts(docs, id_col, text).join(spans, id_col, "left")
            .select(id_col, cut("packed", "start", "end").alias("_c")).select(id_col, "_c.*"))
