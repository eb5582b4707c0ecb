"""Encoding texts into sentence pieces and back.

The merge order of a byte-pair piece model is the score of the merged piece,
leftmost first.  Two neighbouring characters that stand side by side in no piece
(a letter and the space after it, for one) are never merged across, so a text
falls into units that merge independently.  Each distinct unit is merged once
and remembered; all new units of a batch are merged together, in rounds over
flat symbol arrays.
"""

from __future__ import annotations

import heapq
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.ragged import gather, list_array, offsets

SPACE = "▁"
NO_RANK = np.iinfo(np.int64).max
# Units longer than this are merged one by one with a heap: a round costs time
# in the length of a unit, and a unit of n symbols may need n rounds.
LONG_UNIT = 200
# Units remembered per worker (about 50 bytes each); beyond this the memory starts afresh.
REMEMBERED_UNITS = 2_000_000
# Texts are encoded together up to so many characters, which bounds the working arrays.
CHARACTERS_AT_ONCE = 2_000_000


class PieceModel:
    """Pieces, ranks and merges of a byte-pair sentence-piece model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        sp = SentencePieceProcessor(model_file=model_file)
        n = sp.get_piece_size()
        self.pieces = [sp.id_to_piece(i) for i in range(n)]
        self.bos, self.eos, self.unk = sp.bos_id(), sp.eos_id(), sp.unk_id()
        self.byte_ids = {int(p[1:-1], 16): i for i, p in enumerate(self.pieces) if sp.is_byte(i)}
        self.control = {i for i in range(n) if sp.is_control(i)}
        special = self.control | {self.unk} | set(self.byte_ids.values())
        self.normal = {p: i for i, p in enumerate(self.pieces) if i not in special}
        scores = np.array([sp.get_score(i) for i in range(n)])
        # Equal scores share a rank, so that the leftmost pair goes first.
        self.rank_of = np.unique(-scores, return_inverse=True)[1].astype(np.int64)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k in (
            "pieces", "bos", "eos", "unk", "byte_ids", "control", "normal", "rank_of")}

    @cached_property
    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Classes of code points, and which class may follow which inside a piece."""
        long = [p for p in self.normal if len(p) > 1]
        chars = sorted(set("".join(long)))
        number = {c: i for i, c in enumerate(chars, 1)}            # 0: in no longer piece
        kind = np.zeros(0x110000, dtype=np.int32)
        kind[[ord(c) for c in chars]] = range(1, len(chars) + 1)
        joined = np.zeros((len(chars) + 1, len(chars) + 1), dtype=bool)
        for p in long:
            for a, b in zip(p, p[1:]):
                joined[number[a], number[b]] = True
        return kind, joined

    @cached_property
    def symbol_of(self) -> np.ndarray:
        """Piece id of each single code point, -1 where the model has none."""
        table = np.full(0x110000, -1, dtype=np.int64)
        for p, i in self.normal.items():
            if len(p) == 1:
                table[ord(p)] = i
        return table

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys ``left * size + right`` of all mergeable pairs, and the pieces they give."""
        size, found = len(self.pieces), {}
        for p, i in self.normal.items():
            for k in range(1, len(p)):
                a, b = self.normal.get(p[:k]), self.normal.get(p[k:])
                if a is not None and b is not None:
                    found[a * size + b] = i
        keys = np.array(sorted(found), dtype=np.int64)
        return keys, np.array([found[k] for k in keys.tolist()], dtype=np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges into, -1 for none."""
        keys, out = self.merges
        want = np.where((left >= 0) & (right >= 0), left * len(self.pieces) + right, -1)
        at = np.minimum(np.searchsorted(keys, want), len(keys) - 1)
        return np.where(keys[at] == want, out[at], -1)

    # -- merging -----------------------------------------------------------

    def merge_units(self, points: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units, concatenated, and the number of ids of each.

        ``points`` holds the code points of the units, one after the other.
        """
        symbols = self.symbol_of[points]
        symbols = np.where(symbols < 0, -1 - points, symbols)      # unknown characters stay recognisable
        unit = np.repeat(np.arange(len(lengths)), lengths)
        done, starts = [], offsets(lengths)
        for u in np.flatnonzero(lengths > LONG_UNIT):
            ids = self._merge_long(symbols[starts[u]:starts[u + 1]].tolist())
            done.append((np.full(len(ids), u), np.array(ids, dtype=np.int64)))
        short = lengths[unit] <= LONG_UNIT
        done += self._merge_rounds(unit[short], symbols[short])
        unit, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(unit, kind="stable")
        return self._with_bytes(unit[order], symbols[order], len(lengths))

    def _merge_rounds(self, unit: np.ndarray, symbols: np.ndarray) -> list:
        """One merge per unit and round: its pair of the smallest rank, leftmost first."""
        done = []
        piece = self._pairs(unit, symbols)
        while len(unit):
            rank = np.where(piece >= 0, self.rank_of[piece], NO_RANK)
            first = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
            size = np.diff(np.r_[first, len(unit)])
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            finished = best == NO_RANK
            done.append((unit[finished], symbols[finished]))
            hit = np.flatnonzero((rank == best) & ~finished)
            hit = hit[np.r_[True, unit[hit][1:] != unit[hit][:-1]]] if len(hit) else hit
            symbols[hit] = piece[hit]
            keep = ~finished
            keep[hit + 1] = False
            moved = np.cumsum(keep)[hit] - 1
            unit, symbols, piece = unit[keep], symbols[keep], piece[keep]
            near = np.concatenate([moved, moved[moved > 0] - 1])   # only pairs beside a merge changed
            after = np.minimum(near + 1, len(unit) - 1)
            new = self.merged(symbols[near], symbols[after])
            piece[near] = np.where((after > near) & (unit[near] == unit[after]), new, -1)
        return done

    def _pairs(self, unit: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        piece = np.full(len(unit), -1, dtype=np.int64)
        if len(unit) > 1:
            piece[:-1] = np.where(unit[1:] == unit[:-1], self.merged(symbols[:-1], symbols[1:]), -1)
        return piece

    @cached_property
    def _merge_table(self) -> dict[int, int]:
        return dict(zip(*(x.tolist() for x in self.merges)))

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one very long unit, n log n in its length."""
        size, table, n = len(self.pieces), self._merge_table, len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        heap = []

        def push(a: int, b: int) -> None:
            if a >= 0 and b >= 0 and symbols[a] >= 0 and symbols[b] >= 0:
                p = table.get(symbols[a] * size + symbols[b])
                if p is not None:
                    heapq.heappush(heap, (int(self.rank_of[p]), a, b, symbols[a], symbols[b], p))
        for i in range(n - 1):
            push(i, i + 1)
        gone = [False] * n
        while heap:
            _, a, b, x, y, p = heapq.heappop(heap)
            if gone[a] or gone[b] or symbols[a] != x or symbols[b] != y or after[a] != b:
                continue
            symbols[a], gone[b] = p, True
            after[a] = after[b]
            if after[b] >= 0:
                before[after[b]] = a
            push(before[a], a)
            push(a, after[a])
        return [s for s, g in zip(symbols, gone) if not g]

    def _with_bytes(self, unit: np.ndarray, symbols: np.ndarray, n_units: int) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters that the model lacks as byte pieces."""
        lost = symbols < 0
        if lost.any():
            points, which = np.unique(-1 - symbols[lost], return_inverse=True)
            spelt = [[self.byte_ids.get(b, self.unk) for b in chr(p).encode("utf-8", "replace")]
                     if self.byte_ids else [self.unk] for p in points.tolist()]
            n = np.fromiter(map(len, spelt), np.int64, len(spelt))
            lengths, starts = np.ones(len(symbols), np.int64), symbols.copy()
            lengths[lost], starts[lost] = n[which], len(self.pieces) + offsets(n)[which]
            flat = np.concatenate([np.arange(len(self.pieces)), *map(np.array, spelt)])
            unit, symbols = np.repeat(unit, lengths), gather(flat, starts, lengths)
        return symbols.astype(np.int32), np.bincount(unit, minlength=n_units)

    # -- whole texts -------------------------------------------------------

    @cached_property
    def _memory(self) -> dict:
        """Units met so far by hash; the first two stand for the begin and the end id."""
        return {"hashes": np.zeros(0, np.uint64), "at": np.zeros(0, np.int64),
                "ids": np.array([self.bos, self.eos], np.int32), "lengths": np.ones(2, np.int64)}

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with begin and end ids, concatenated, and the number of ids of each."""
        done, some, size = [], [], 0
        for t in texts:
            some.append(SPACE + t if t else "")
            size += len(some[-1])
            if size > CHARACTERS_AT_ONCE:
                done.append(self._encode(some))
                some, size = [], 0
        done.append(self._encode(some))
        ids, counts = zip(*done)
        return np.concatenate(ids), np.concatenate(counts)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.where(points == 32, ord(SPACE), points).astype(np.int64)
        text_at = offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
        kind, joined = self.neighbours
        kinds = kind[points]
        starts_unit = np.ones(len(points) + 1, dtype=bool)
        starts_unit[1:-1] = ~joined[kinds[:-1], kinds[1:]]
        starts_unit[text_at] = True
        bounds = np.flatnonzero(starts_unit)
        starts, lengths = bounds[:-1], np.diff(bounds)
        unit = self._remembered(points, starts, lengths)
        m = self._memory
        # Units of each text, between a begin and an end unit.
        first = np.searchsorted(starts, text_at)
        unit = np.insert(unit, np.repeat(first, 2)[1:-1], np.tile([0, 1], len(texts)))
        sizes = m["lengths"][unit]
        total = offsets(sizes)
        ends = total[first[1:] + 2 * np.arange(1, len(texts) + 1)]
        return gather(m["ids"], m["starts"][unit], sizes), np.diff(ends, prepend=0)

    def _remembered(self, points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of each unit in the memory, after merging those not met before."""
        place = np.arange(len(points)) - np.repeat(starts, lengths)
        hashes = (np.add.reduceat(_mixed(points | place << 21), starts) if len(starts)
                  else np.zeros(0, np.uint64))
        seen, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._memory["hashes"]) + len(seen) > REMEMBERED_UNITS:
            del self._memory
        m = self._memory
        at = np.searchsorted(m["hashes"], seen)
        known = np.zeros(len(seen), dtype=bool)
        inside = at < len(m["hashes"])
        known[inside] = m["hashes"][at[inside]] == seen[inside]
        new = sample[~known]
        if len(new) or "starts" not in m:
            ids, sizes = (self.merge_units(gather(points, starts[new], lengths[new]), lengths[new]) if len(new)
                          else (m["ids"][:0], m["lengths"][:0]))
            numbers = len(m["lengths"]) + np.arange(len(new))
            m["hashes"] = np.insert(m["hashes"], at[~known], seen[~known])
            m["at"] = np.insert(m["at"], at[~known], numbers)
            m["ids"], m["lengths"] = np.concatenate([m["ids"], ids]), np.concatenate([m["lengths"], sizes])
            m["starts"] = offsets(m["lengths"])[:-1]
        return m["at"][np.searchsorted(m["hashes"], seen)][which]

    @cached_property
    def _surfaces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What each id stands for in a decoded text, as bytes."""
        byte_of = {i: bytes([b]) for b, i in self.byte_ids.items()}
        text = [b"" if i in self.control else " ⁇ ".encode() if i == self.unk else byte_of.get(i)
                or p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        lengths = np.fromiter(map(len, text), np.int64, len(text))
        return np.frombuffer(b"".join(text), np.uint8), offsets(lengths)[:-1], lengths

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the space that encoding puts in front."""
        flat, starts, lengths = self._surfaces
        text = gather(flat, starts[ids], lengths[ids]).tobytes()
        first = next((i for i in ids.tolist() if i not in self.control), None)
        if first is not None and self.pieces[first].startswith(SPACE):
            text = text[1:]
        try:
            return text.decode()
        except UnicodeDecodeError:
            return _decode_broken(text)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of integers."""
    x = x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _decode_broken(text: bytes) -> str:
    """One replacement character for each byte that is not part of valid UTF-8."""
    return re.sub("[\udc80-\udcff]", "�", text.decode("utf-8", "surrogateescape"))


def piece_functions(spark: SparkSession, model_file: str):
    """Column functions ``encode(text) -> array<int>`` and ``decode(ids) -> string``.

    ``encode`` gives the ids that the model assigns to the whole text, between
    its begin and end ids; a null text counts as empty.  ``decode`` is its
    inverse; null ids give null.  The model (a few hundred kilobytes, whatever
    the data) is sent to every executor once.
    """
    model = spark.sparkContext.broadcast(PieceModel(model_file))

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        return list_array(*model.value.encode(text.to_pylist()))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        flat, at = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        valid = ids.is_valid().to_pylist()
        return pa.array([model.value.decode(flat[a:b]) if ok else None
                         for a, b, ok in zip(at[:-1], at[1:], valid)], pa.string())

    return encode, decode


def ids_sha256(ids) -> Column:
    """SHA-256 (lowercase hex) of the ids as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("string")
    def digest(ids: pa.Array) -> pa.Array:
        from hashlib import sha256
        flat, at = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
        return pa.array([sha256(flat[a:b].tobytes()).hexdigest() if ok else None
                         for a, b, ok in zip(at[:-1], at[1:], ids.is_valid().to_pylist())], pa.string())
    return digest(F.col(ids) if isinstance(ids, str) else ids)
