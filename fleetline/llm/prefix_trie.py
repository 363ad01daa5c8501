"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A conversation is a path of turns, each named by a digest and the length of its text.
Equal conversations are counted first, so a third of all rows being copies is one path.
Distinct paths are dealt to shards by ranges of their order, in which all paths through a
node stand together.  Each shard numbers its turns and builds a ternary search tree, putting
in the median path first, then the medians of both halves, and so on, which keeps the tree
balanced.  One run over its nodes, children before parents, adds up members, leaves and savings.

Only nodes on the path where two shards meet are in both.  Shards know the paths next to
theirs, so each of these nodes is counted by the first shard that has it, and what shards
found for it is added up in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline.session import materialize, sized_broadcast

# Bytes that name a turn: 16 of a digest, 4 of the text's length.
TURN_BYTES = 20
# Paths that a shard holds, in bytes.
SHARD_BYTES = 8 << 20
# Ids joined into one piece of text before they are hashed.
IDS_A_PIECE = 65_536

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = "node binary, parent binary, conv_id long, depth long, parent_conv_id long, " + "".join(f"{c} long, " for c in COUNTS) + "ends string"


def turn_name(role: Column, text: Column) -> Column:
    """``TURN_BYTES`` in hex: equal for equal role and text only."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(digest, F.lpad(F.lower(F.hex(F.length(text))), 8, "0"))


def conversation_paths(turns: DataFrame, order: str = "turn") -> DataFrame:
    """(conv_id, path) for rows of (conv_id, turn, role, text), null turns first, ties by role and text's digest."""
    named = turns.select("conv_id", F.struct(F.col(order).alias("at"), turn_name(F.col("role"), F.col("text")).alias("name")).alias("t"))
    names = F.transform(F.sort_array(F.collect_list("t")), lambda t: t["name"])
    return named.groupBy("conv_id").agg(F.unhex(F.array_join(names, "")).alias("path"))


def id_digests(members: DataFrame) -> DataFrame:
    """(key, ends): SHA-256 of all ``conv_id`` of each key, in ascending order, joined by commas.

    Ids are joined to pieces of text where a sort by key and id leaves them, and only these
    pieces are brought together, so a key with very many ids is no burden for one task.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            starts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
            runs = zip(starts, [*starts[1:], len(keys)])
            pieces = [(a, b) for start, end in runs for a in range(start, end, IDS_A_PIECE) for b in [min(a + IDS_A_PIECE, end)]]
            texts = pa.array([",".join(map(str, ids[a:b])) for a, b in pieces], pa.string())
            firsts = pa.array([a for a, _ in pieces], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(firsts), batch.column(1).take(firsts), texts], ["key", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["key", "ends"])

        last = state = None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if state and key == last:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((last, state.hexdigest()))
                last, state = key, hashlib.sha256(ids.encode())
            yield rows(done)
        if state:
            yield rows([(last, state.hexdigest())])

    ordered = members.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    pieces = ordered.mapInArrow(join, "key binary, first long, ids string")
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key binary, ends string")


def median_order(count: int) -> Iterator[int]:
    """0 to count - 1: the middle first, then the middles of both halves, and so on."""
    level = [(0, count)]
    while level:
        halves = []
        for a, b in level:
            if a < b:
                middle = (a + b) // 2
                yield middle
                halves += [(a, middle), (middle + 1, b)]
        level = halves


class TernaryTree:
    """Ternary search tree over sequences of integers.

    Node 0 stands for the empty sequence.  Nodes are numbered as they are made, so parents
    come before their children.
    """

    def __init__(self):
        self.turn, self.parent = [-1], [-1]
        self.low, self.high, self.down = [0], [0], [0]  # 0: none

    def add(self, sequence: list[int]) -> int:
        """The node that the sequence ends in."""
        turn, low, high, down = self.turn, self.low, self.high, self.down
        node = 0
        for value in sequence:
            parent, links, at = node, down, node
            while (node := links[at]) and turn[node] != value:
                links, at = (low if value < turn[node] else high), node
            if not node:
                node = links[at] = len(turn)
                turn.append(value)
                self.parent.append(parent)
                low.append(0)
                high.append(0)
                down.append(0)
        return node


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two paths have in common from the start; -1 if there is no other path."""
    if a is None or b is None:
        return -1
    most = min(len(a), len(b)) // TURN_BYTES
    same = np.frombuffer(a, np.uint8, most * TURN_BYTES) == np.frombuffer(b, np.uint8, most * TURN_BYTES)
    whole = same.reshape(most, TURN_BYTES).all(axis=1)
    return most if whole.all() else int(whole.argmin())


def shard_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one shard; those that other shards have too are named and hold this shard's part.

    Rows are distinct paths with their number of conversations, smallest id and digest of
    ids.  The paths next to the shard's own come along with a number of 0.
    """
    table = table.sort_by("path")
    counts, paths = table["n_convs"].to_pylist(), table["path"].to_pylist()
    before, after = (paths[0] if not counts[0] else None), (paths[-1] if not counts[-1] else None)
    own = slice(not counts[0], len(counts) - (not counts[-1]))
    counts, paths = counts[own], paths[own]
    ids, digests = table["conv_id"].to_pylist()[own], table["ends"].to_pylist()[own]

    names = [[path[k : k + TURN_BYTES] for k in range(0, len(path), TURN_BYTES)] for path in paths]
    ordered = sorted({name for path in names for name in path})
    code = {name: k for k, name in enumerate(ordered)}
    tree, last_node = TernaryTree(), [0] * len(paths)
    for i in median_order(len(paths)):
        last_node[i] = tree.add([code[name] for name in names[i]])

    size, parent = len(tree.turn), tree.parent
    length = [0, *(int.from_bytes(ordered[t][-4:]) for t in tree.turn[1:])]
    depth = [0] * size
    for node in range(1, size):
        depth[node] = depth[parent[node]] + 1
    members, smallest, ends = [0] * size, [None] * size, [None] * size
    for node, count, first, digest in zip(last_node, counts, ids, digests):
        members[node], smallest[node], ends[node] = count, first, digest

    # Nodes on the first path that an earlier shard has, and all that other shards have.
    shared: dict[int, bytes] = {}
    seen = set()
    for path, node, other in ((paths[0], last_node[0], before), (paths[-1], last_node[-1], after)):
        common = shared_turns(path, other)
        while node >= 0:
            if depth[node] <= common:
                shared[node] = hashlib.md5(path[: depth[node] * TURN_BYTES]).digest()
                if other is before:
                    seen.add(node)
            node = parent[node]
    goes_on = last_node[-1] if shared_turns(paths[-1], after) * TURN_BYTES == len(paths[-1]) else None

    children, leaves, saved = [0] * size, [0] * size, [0] * size
    childless = set(range(size)) - set(parent) - {goes_on}
    for node in range(size - 1, -1, -1):
        leaves[node] += node in childless
        saved[node] += (members[node] - (node not in seen)) * length[node]
        up = parent[node]
        if up >= 0:
            members[up] += members[node]
            smallest[up] = smallest[node] if smallest[up] is None else min(smallest[up], smallest[node])
            children[up] += node not in seen
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    columns = [
        pa.array([shared.get(node) for node in range(size)], pa.binary()),
        pa.array([shared.get(up) for up in parent], pa.binary()),
        pa.array(smallest, pa.int64()),
        pa.array(depth, pa.int64()),
        pa.array([None if up < 0 or up in shared else smallest[up] for up in parent], pa.int64()),
        *(pa.array(c, pa.int64()) for c in (members, children, leaves, saved)),
        pa.array(ends, pa.string()),
    ]
    return pa.table(columns, ["node", "parent", "conv_id", "depth", "parent_conv_id", *COUNTS, "ends"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of conversations, from the empty one on.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may add ids (conv_id) that have
    no turns.  Columns of the result: conv_id (the smallest of those that begin so), depth (number
    of turns), parent_conv_id (conv_id of the opening one turn shorter), n_convs, n_children,
    n_leaves (openings below or equal that nothing continues), saved_tokens (code points that need
    not be stored again, here and below, if every opening is stored once) and ends_sha256 (digest of
    the ids of conversations that are just this opening).

    Null roles and texts count as empty, and repeated rows are turns of their own.  Null
    turns come first, and turns that share a number are ordered by digest.  Rows
    without a conv_id belong to no conversation and are left out.  Without conversations there is
    no opening and the result is empty.  A task needs memory for ``SHARD_BYTES`` of paths or the
    longest conversation, at ``TURN_BYTES`` a turn.
    """
    paths = conversation_paths(turns.filter("conv_id is not null"))
    if conversations is not None:
        bare = conversations.filter("conv_id is not null").select("conv_id").distinct().join(paths, "conv_id", "left_anti")
        paths = paths.unionByName(bare.select("conv_id", F.unhex(F.lit("")).alias("path")))
    paths = materialize(paths.withColumn("key", F.unhex(F.md5("path"))))
    distinct = paths.groupBy("key", "path").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    distinct = materialize(distinct.join(id_digests(paths), "key").drop("key"))
    held = distinct.agg(F.sum(F.length("path") + TURN_BYTES)).first()[0] or 0
    shards = distinct.repartitionByRange(1 + held // SHARD_BYTES, "path").withColumn("shard", F.spark_partition_id())
    shards = materialize(shards)

    along = Window.orderBy("shard")  # one row for each shard
    edges = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    beside = edges.select("shard", F.array(F.lag("high").over(along), F.lead("low").over(along)).alias("paths"))
    beside = beside.select("shard", F.explode("paths").alias("path"))
    beside = beside.filter("path is not null").selectExpr("path", "0L as n_convs", "null as conv_id", "null as ends", "shard")
    nodes = materialize(shards.unionByName(beside).groupBy("shard").applyInArrow(shard_nodes, NODE))

    whole = nodes.filter("node is null")
    met = nodes.filter("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"),
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in COUNTS],
        F.max("ends").alias("ends"),
    )
    met = materialize(met)
    names = sized_broadcast(met.select(F.col("node").alias("parent"), F.col("conv_id").alias("_met")))
    return whole.unionByName(met).join(names, "parent", "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "_met").alias("parent_conv_id"),
        *COUNTS,
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
