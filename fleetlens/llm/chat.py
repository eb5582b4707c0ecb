"""Conversations as token sequences for training.

Roles and texts are encoded on their own, and reserved ids that no text can
produce are spliced in between: turn start, end of role, turn end.  The loss
mask marks the text of the assistant's turns.  Written out, the reserved ids
are control strings; the same strings inside a role or text are escaped with a
backslash before encoding, so a sequence reads back exactly either way.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.ragged import list_array, offsets

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TURN, SAYS, END = "### ", ": ", "</turn>\n"
CONTROL = re.compile(r"\\|### |: |</turn>")
ASSISTANT = "assistant"


def escape(text: str) -> str:
    """The text with no control string left in it: a backslash splits each one."""
    return CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return re.sub(r"(?s)\\(.)", lambda m: m[1], text)


class ChatTemplate:
    """A byte-pair vocabulary (a file of base64 tokens and ranks) with three reserved ids above it."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as f:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.turn, self.says, self.end = (max(self.ranks.values()) + i for i in (1, 2, 3))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "encoding"}

    @cached_property
    def encoding(self):
        from tiktoken import Encoding
        return Encoding("chat", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    def assemble(self, roles: list[str], texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and loss mask of all turns, concatenated, and the length of each turn."""
        encode = self.encoding.encode_ordinary
        segments, trained = [], []
        for role, text in zip(roles, texts):
            segments += [[self.turn], encode(escape(role)), [self.says], encode(escape(text)), [self.end]]
            trained += [False, False, False, role == ASSISTANT, False]
        bounds = offsets([len(s) for s in segments])
        # +1 where a trained segment starts and -1 where it ends; the prefix sum is the mask.
        steps = np.zeros(bounds[-1] + 1, np.int64)
        which = np.flatnonzero(trained)
        np.add.at(steps, bounds[which], 1)
        np.add.at(steps, bounds[which + 1], -1)
        ids = np.fromiter(chain.from_iterable(segments), np.int32, bounds[-1])
        return ids, np.cumsum(steps[:-1]) > 0, np.diff(bounds[::5])

    def text_of(self, ids) -> str:
        """Escaped text of ids without a reserved one among them."""
        return self.encoding.decode_bytes(list(ids)).decode("utf-8", "replace")

    def segments(self, ids: list[int]) -> tuple[str, str]:
        """Role and text of one turn, still escaped."""
        says = ids.index(self.says)
        return self.text_of(ids[1:says]), self.text_of(ids[says + 1:-1])

    def read_turn(self, ids: list[int]) -> tuple[str, str]:
        """Role and text of one turn."""
        role, text = self.segments(ids)
        return unescape(role), unescape(text)

    def written(self, ids: list[int]) -> str:
        """One turn as text, with its control strings."""
        return TURN + SAYS.join(self.segments(ids)) + END


def share_template(spark: SparkSession, ranks_file: str):
    """Send a template (about a megabyte) to every executor."""
    return spark.sparkContext.broadcast(ChatTemplate(ranks_file))


def format_turns(turns: DataFrame, template, role: str = "role", text: str = "text") -> DataFrame:
    """Add the token ``ids`` and the ``loss`` mask of every turn.

    A conversation's sequence is that of its turns in order.  Null roles and
    texts count as empty; columns named ids or loss are replaced.
    """
    @F.arrow_udf("struct<ids:array<int>, loss:array<boolean>>")
    def assemble(roles: pa.Array, texts: pa.Array) -> pa.Array:
        ids, loss, sizes = template.value.assemble([r or "" for r in roles.to_pylist()],
                                                   [t or "" for t in texts.to_pylist()])
        return pa.StructArray.from_arrays([list_array(ids, sizes), list_array(loss, sizes)], names=["ids", "loss"])
    return (turns.withColumn("_turn", assemble(role, text))
            .withColumns({"ids": F.col("_turn.ids"), "loss": F.col("_turn.loss")}).drop("_turn"))


def conversation_digests(turns: DataFrame, template) -> DataFrame:
    """What each formatted conversation holds, read back from its ids and masks.

    Takes conv_id, turn, role, text.  The turns of a conversation are read in
    order of turn, role and text, one at a time, so its length does not
    matter.  Null conversation ids form one conversation.
    """
    order = ["conv_id", "turn", "role", "text"]
    formatted = (format_turns(turns.select(*order).repartition("conv_id").sortWithinPartitions(*order), template)
                 .select("conv_id", "ids", "loss"))
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t, now, done = template.value, None, []

        def result():
            return (now["id"], now["turns"], now["all"].hexdigest(), now["chars"], now["loss"].hexdigest(), now["size"])
        for batch in batches:
            convs, ids, loss = batch.columns
            ends = offsets(ids.value_lengths().to_numpy())
            flat, mask = ids.flatten().to_numpy(), loss.flatten().to_numpy(zero_copy_only=False)
            for conv, a, b in zip(convs.to_pylist(), ends[:-1], ends[1:]):
                if now is None or conv != now["id"]:
                    if now:
                        done.append(result())
                    now = {"id": conv, "turns": 0, "all": sha256(), "chars": 0, "loss": sha256(), "size": 0}
                role, text = t.segments(flat[a:b].tolist())
                learnt = unescape(t.text_of(flat[a:b][mask[a:b]].tolist()))
                now["all"].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                now["loss"].update(learnt.encode())
                now["turns"] += 1
                now["chars"] += len(learnt)
                now["size"] += len(TURN + role + SAYS + text + END)
            if done:
                yield _rows(done)
                done = []
        if now:
            yield _rows([result()])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
    return formatted.mapInArrow(digest, schema)
