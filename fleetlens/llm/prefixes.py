"""Prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are sorted by their turns over range partitions.  A node of the
trie, one sequence of first turns, lies in a single partition unless it is on
the path to some partition's first conversation.  Those paths form the
skeleton, a small trie that every task gets.  Each partition finishes all its
other nodes on its own; for nodes of the skeleton it returns what it holds of
them, and these parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import shared_dir

# Conversations in one partition; it holds their nodes in memory.
SHARD = 50_000
# Ids joined into one text when those of a skeleton node are handed over.
IDS = 10_000
BATCH = 10_000

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
# ``path`` numbers the skeleton node at each depth above; parts of skeleton nodes also carry their last turn's size.
PART = NODE + ", path array<int>, kind string, size long, ids string"
PART_ARROW = pa.schema([(f, pa.int64()) for f in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                                                  "n_leaves", "saved_tokens")]
                       + [("ends_sha256", pa.string()), ("path", pa.list_(pa.int32())), ("kind", pa.string()),
                          ("size", pa.int64()), ("ids", pa.string())])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, a digest of each turn in order, and each turn's code points.

    Order is by ``turn``, null first, then by digest.  A null role or text is
    empty.  ``conversations`` may name ids that have no turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat_ws("\n", F.length(role), role, text), 256)), 1, 16)
    paths = (turns.filter("conv_id is not null")
             .select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("size")).alias("_t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("_t")).alias("_t")))
    if conversations is not None:
        ids = conversations.select("conv_id").filter("conv_id is not null").distinct()
        paths = ids.join(paths, "conv_id", "left").withColumn("_t", F.coalesce("_t", F.array().cast(paths.schema["_t"].dataType)))
    return paths.select("conv_id", F.col("_t.digest").alias("path"), F.col("_t.size").alias("sizes"))


def _common(a: list, b: list) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def _skeleton(firsts: list[tuple[list, int]]) -> list[list[int]]:
    """For each partition's first conversation, the number of the skeleton node at each depth.

    Nodes of one depth are told apart by the first partition on whose path they are.
    """
    out, before = [], []
    for k, (path, _) in enumerate(firsts):
        shared = _common(before, path)
        out.append((out[-1][:shared + 1] if out else [0]) + [k] * (len(path) - shared))
        before = path
    return out


class _Node:
    """A node that is still open: what has been seen of it in this partition."""

    def __init__(self, path, size):
        self.path, self.size = path, size          # path: skeleton numbers down to this node, None off the skeleton
        self.first = None
        self.n = self.children = self.leaves = self.saved = 0
        self.ends, self.digest, self.waiting = [], None, []

    def add_end(self, conv_id):
        self.n += 1
        self.first = conv_id if self.first is None else min(self.first, conv_id)
        if self.path is None:
            if self.digest is None:
                self.digest = hashlib.sha256(str(conv_id).encode())
            else:
                self.digest.update(f",{conv_id}".encode())
        else:
            self.ends.append(conv_id)


def _shard_nodes(rows: Iterator[tuple[int, list, list]], firsts: list, skeleton: list) -> Iterator[tuple]:
    """Finished nodes and parts of skeleton nodes from one partition's sorted conversations."""
    nothing, before, open_nodes, near = hashlib.sha256().hexdigest(), [], [], []

    def ids(node):
        out = (node.ends[0], len(open_nodes) - 1, None, None, None, None, None, None, node.path, "ids", None,
               ",".join(map(str, node.ends)))
        node.ends = []
        return out

    def close():
        if open_nodes[-1].ends:
            yield ids(open_nodes[-1])
        node, depth = open_nodes.pop(), len(open_nodes)
        above = open_nodes[-1] if open_nodes else None
        if above:
            above.n += node.n
            above.first = node.first if above.first is None else min(above.first, node.first)
        if node.path is not None:
            yield (node.first, depth, None, node.n, node.children, node.leaves, node.saved, None, node.path, "part",
                   node.size, None)
            return
        for row in node.waiting:                    # its children lacked only this node's smallest member
            yield (*row[:2], node.first, *row[3:])
        leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.size
        row = (node.first, depth, None, node.n, node.children, leaves, saved,
               node.digest.hexdigest() if node.digest else nothing, above.path, "node", None, None)
        above.children, above.leaves, above.saved = above.children + 1, above.leaves + leaves, above.saved + saved
        if above.path is None:
            above.waiting.append(row)
        else:
            yield row

    for conv_id, path, sizes in rows:
        if not open_nodes:
            k = firsts.index((path, conv_id))
            near = [(firsts[i][0], skeleton[i]) for i in (k, k + 1) if i < len(firsts)]
            open_nodes.append(_Node([0], 0))
        shared = _common(before, path)
        while len(open_nodes) > shared + 1:
            yield from close()
        if len(path) > shared:
            deep, numbers = max(((_common(path, p), s) for p, s in near), key=lambda x: x[0])
            for d in range(shared + 1, len(path) + 1):
                open_nodes.append(_Node(numbers[:d + 1] if d <= deep else None, sizes[d - 1]))
        open_nodes[-1].add_end(conv_id)
        if len(open_nodes[-1].ends) >= IDS:
            yield ids(open_nodes[-1])
        before = path
    while open_nodes:
        yield from close()


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), PART_ARROW)], schema=PART_ARROW)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), PART_ARROW)], schema=PART_ARROW)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole skeleton nodes from their summed parts, deepest first; there is one row per node."""
    nodes = {(r[1], r[8][-1]): list(r) for r in _rows(batches)}
    for (depth, _), r in sorted(nodes.items(), key=lambda x: -x[0][0]):
        r[5] = r[5] or 1
        r[6] += (r[3] - 1) * r[10]
        if depth:
            above = nodes[depth - 1, r[8][-2]]
            r[2] = above[0]
            above[4], above[5], above[6] = above[4] + 1, above[5] + r[5], above[6] + r[6]
    yield from _batches(tuple(r) for r in nodes.values())


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each skeleton node's comma-joined ids, which come in order and piece by piece."""
    def digests():
        at = digest = None
        for depth, number, _, ids in _rows(batches):
            if at != (depth, number):
                if at:
                    yield (*at, digest.hexdigest())
                at, digest = (depth, number), hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        if at:
            yield (*at, digest.hexdigest())
    rows = list(digests())
    yield pa.RecordBatch.from_pydict({"depth": pa.array([r[0] for r in rows], pa.int64()),
                                      "number": pa.array([r[1] for r in rows], pa.int32()),
                                      "digest": pa.array([r[2] for r in rows], pa.string())})


def prefix_trie(paths: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row per node of the trie over ``conversation_paths``.

    A node is a distinct sequence of first turns, from the root without turns
    down; its members are the conversations that start with it.  Returns
    conv_id (smallest member), depth, parent_conv_id (the parent's; null for
    the root), n_convs (members), n_children, n_leaves (childless nodes below,
    or itself), saved_tokens (over the node and all below: code points of the
    last turn for every member but one) and ends_sha256 (digest of the
    comma-joined ids of the members that end here, ascending).  No
    conversation gives no row.  Ids must be distinct and not null.
    """
    spark = paths.sparkSession
    shared_dir(spark)
    paths = paths.select("conv_id", "path", "sizes").checkpoint()
    shards = max(spark.sparkContext.defaultParallelism, -(-paths.count() // shard))
    # Equal conversations may fill several partitions, so the id takes part in the order.
    paths = (paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint())

    def first_row(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.slice(0, 1)
                return
    # One conversation per partition.
    firsts = sorted((list(map(bytes, r.path)), r.conv_id)
                    for r in paths.select("conv_id", "path").mapInArrow(first_row, "conv_id long, path array<binary>").collect())
    shared = spark.sparkContext.broadcast((firsts, _skeleton(firsts)))
    found = paths.mapInArrow(lambda batches: _batches(_shard_nodes(_rows(batches), *shared.value)), PART).checkpoint()

    number = F.element_at("path", -1)
    parts = (found.filter("kind = 'part'").groupBy("depth", number.alias("_n")).agg(
        F.min("conv_id").alias("conv_id"), F.first("path").alias("path"), F.first("size").alias("size"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    empty = {"parent_conv_id": F.lit(None).cast("long"), "ends_sha256": F.lit(None).cast("string"),
             "kind": F.lit("node"), "ids": F.lit(None).cast("string")}
    columns = found.columns
    skeleton = parts.withColumns(empty).select(columns).repartition(1).mapInArrow(_add_up, PART)
    ends = (found.filter("kind = 'ids'").select("depth", number.alias("number"), "conv_id", "ids")
            .repartition("depth", "number").sortWithinPartitions("depth", "number", "conv_id")
            .mapInArrow(_digest_ids, "depth long, number int, digest string"))
    skeleton = (skeleton.withColumn("number", number).join(ends, ["depth", "number"], "left")
                .withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(b""), 256))).checkpoint())
    # Children of skeleton nodes learn their parent's smallest member.
    tops = skeleton.select((F.col("depth") + 1).alias("depth"), "number", F.col("conv_id").alias("_parent"))
    local = (found.filter("kind = 'node'").withColumn("number", number).join(F.broadcast(tops), ["depth", "number"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")))
    names = [f.split()[0] for f in NODE.split(", ")]
    return local.select(names).unionByName(skeleton.select(names))
