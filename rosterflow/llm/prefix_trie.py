"""Prefix trie of conversations: what shared openings are worth, computed shard by shard.

Every conversation is a path of turns from a common root.  The paths are sorted
and cut into shards by range.  Wherever a shard ends, the path to its last
conversation splits the trie.  Only nodes on such splitter paths can have members
in several shards; together they are the skeleton, a small trie that every task
receives.  A task reads its sorted shard once, keeping only the current path, and
finishes all other nodes.  For skeleton nodes it returns partial figures, which
are added up and passed on from each node to its parent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.samples import read_table
from rosterflow.llm.workers import map_batches
from rosterflow.session import shared_dir

#: Bytes of a turn's digest in a path.
DIGEST = 16
#: Conversations of a hundred share the opening of their first one.
FAMILY = 100
LONGEST_OPENING = 5
ROWS = 4096
ENDS_AT_ONCE = 4096

#: ``kind`` is "node" for finished nodes, "part" for a shard's share of a skeleton node and "ends" for the ids of
#: conversations that end at one.  ``skeleton`` is that node, or the parent of a finished node if it is in the skeleton.
SHARD = ("kind string, skeleton long, shard long, place long, ends string, chars long, parent_conv_id long, "
         "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


class Skeleton(NamedTuple):
    """Nodes on the splitter paths: number by path, and each node's parent, which has a lower number."""

    number: dict[bytes, int]
    parent: list[int]


class Ends:
    """SHA-256 of a long list of ids that comes in pieces."""

    def __init__(self):
        self._sha, self._empty = hashlib.sha256(), True

    def add(self, ids: str) -> None:
        self._sha.update((ids if self._empty else f",{ids}").encode())
        self._empty = False

    def hexdigest(self) -> str:
        return self._sha.hexdigest()


class Node:
    """Figures of a node on the current path, over the members read so far."""

    __slots__ = ("chars", "children", "conv_id", "convs", "ends", "leaves", "saved", "sha", "skeleton", "waiting")

    def __init__(self, conv_id: int, chars: int, skeleton: int | None):
        self.conv_id, self.chars, self.skeleton = conv_id, chars, skeleton
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends: list[str] = []
        self.sha = Ends()
        self.waiting: list[tuple] = []  # finished children that don't know this node's smallest member yet


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common from the start."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * DIGEST] == b[:middle * DIGEST] else (low, middle - 1)
    return low


def build_skeleton(splitters: list[bytes]) -> Skeleton:
    """The trie of all splitter paths; the root is node 0."""
    number, parent = {b"": 0}, [-1]
    for path in splitters:
        for end in range(DIGEST, len(path) + 1, DIGEST):
            if path[:end] not in number:
                number[path[:end]] = len(parent)
                parent.append(number[path[:end - DIGEST]])
    return Skeleton(number, parent)


class _Shard:
    """Reads the sorted conversations of one shard, keeping only the current path."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton, self.path, self.stack = skeleton, b"", []
        self.shard = self.place = 0
        self.rows: list[tuple] = []

    def add(self, conv_id: int, path: bytes, chars: list[int]) -> None:
        common = shared_turns(self.path, path) if self.stack else -1
        while len(self.stack) > common + 1:
            self.close()
        for depth in range(len(self.stack), len(path) // DIGEST + 1):
            known = self.skeleton.number.get(path[:depth * DIGEST])
            self.stack.append(Node(conv_id, chars[depth - 1] if depth else 0, known))
        node, self.path = self.stack[-1], path
        node.convs, node.conv_id = node.convs + 1, min(node.conv_id, conv_id)
        node.ends.append(str(conv_id))
        if len(node.ends) == ENDS_AT_ONCE:
            self.pass_ends(node)

    def pass_ends(self, node: Node) -> None:
        """Hash the ids that have come together, or return them if other shards have more."""
        if node.ends and node.skeleton is None:
            node.sha.add(",".join(node.ends))
        elif node.ends:
            self.rows.append(("ends", node.skeleton, self.shard, self.place, ",".join(node.ends), *[None] * 9))
            self.place += 1
        node.ends = []

    def close(self) -> None:
        """Finish the last node of the path; the figures of a skeleton node go up later, with those of all shards."""
        node, depth = self.stack.pop(), len(self.stack)
        self.pass_ends(node)
        if node.skeleton is not None:
            self.rows.append(("part", node.skeleton, None, None, None, node.chars, None, node.conv_id, depth, node.convs,
                              node.children, node.leaves, node.saved, None))
            return
        above = self.stack[-1]
        leaves, saved = node.leaves or 1, node.saved + (node.convs - 1) * node.chars
        self.rows.extend((*row[:6], node.conv_id, *row[7:]) for row in node.waiting)
        row = ("node", above.skeleton, None, None, None, None, None, node.conv_id, depth, node.convs, node.children,
               leaves, saved, node.sha.hexdigest())
        (above.waiting if above.skeleton is None else self.rows).append(row)
        above.conv_id, above.convs = min(above.conv_id, node.conv_id), above.convs + node.convs
        above.children, above.leaves, above.saved = above.children + 1, above.leaves + leaves, above.saved + saved


def _walk(skeleton: Skeleton) -> Callable:
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                        for name, kind in (column.split() for column in SHARD.split(", "))])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _Shard(skeleton)
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("shard", "conv_id", "path", "chars")]
            for state.shard, *conversation in zip(*columns, strict=True):
                state.add(*conversation)
                if len(state.rows) >= ROWS:
                    yield _batch(state.rows, schema)
                    state.rows = []
        while state.stack:
            state.close()
        yield _batch(state.rows, schema)

    return walk


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)], schema=schema)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``skeleton, ends_sha256`` from lists of ids sorted by node and order, one piece at a time."""
    node, sha = None, None
    for batch in batches:
        for number, ids in zip(batch.column("skeleton").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if number != node:
                if node is not None:
                    yield pa.RecordBatch.from_pydict({"skeleton": [node], "ends_sha256": [sha.hexdigest()]})
                node, sha = number, Ends()
            sha.add(ids)
    if node is not None:
        yield pa.RecordBatch.from_pydict({"skeleton": [node], "ends_sha256": [sha.hexdigest()]})


def rebuilt_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, path, chars`` of every conversation with the opening of its family put before it.

    The first ``h`` turns come from the family's first conversation (the id
    rounded down to a hundred), ``h`` being 0 to 5 by a checksum of the id.  They
    replace the conversation's own first ``h`` turns.  ``path`` is the row of its
    turns' digests, ``chars`` their lengths.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    own = (turns.where("conv_id IS NOT NULL")
           .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
           .agg(F.sort_array(F.collect_list(F.struct("turn", digest.alias("digest"),
                                                     F.length(text).cast("long").alias("chars")))).alias("own")))
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (LONGEST_OPENING + 1)
    first = own.where(F.col("conv_id") % FAMILY == 0).select(
        F.col("conv_id").alias("family"), F.slice("own", 1, LONGEST_OPENING).alias("opening"))
    opening = F.coalesce(F.slice("opening", F.lit(1), F.col("taken")), F.slice("own", 1, 0))
    rest = F.slice("own", F.col("taken") + 1, F.greatest(F.size("own"), F.lit(1)))
    return (own.withColumn("family", F.col("conv_id") - F.col("conv_id") % FAMILY).join(first, "family", "left")
            .withColumn("taken", taken.cast("int")).withColumn("turns", F.concat(opening, rest))
            .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.chars").alias("chars")))


def _skeleton_nodes(spark: SparkSession, skeleton: Skeleton, shards: DataFrame) -> DataFrame:
    """Finished skeleton nodes, with their number as ``skeleton``.

    The shares of all shards are added up in Spark.  Then there is one row of
    numbers for each skeleton node, so what comes here depends on the number of
    shards, not on that of conversations.
    """
    parts = {row["skeleton"]: row.asDict() for row in shards.where("kind = 'part'").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("chars").alias("chars"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))).toLocalIterator()}
    for number in range(len(skeleton.parent) - 1, -1, -1) if parts else ():
        node = parts[number]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        if number:
            above = parts[skeleton.parent[number]]
            above["conv_id"], above["n_children"] = min(above["conv_id"], node["conv_id"]), above["n_children"] + 1
            for total in ("n_convs", "n_leaves", "saved_tokens"):
                above[total] += node[total]
    rows = [(number, node["conv_id"], node["depth"], parts[skeleton.parent[number]]["conv_id"] if number else None,
             node["n_convs"], node["n_children"], node["n_leaves"], node["saved_tokens"]) for number, node in parts.items()]
    nodes = spark.createDataFrame(rows, "skeleton long, " + ", ".join(f"{c} long" for c in NODE[:-1]))
    ends = (shards.where("kind = 'ends'").repartition("skeleton").sortWithinPartitions("skeleton", "shard", "place")
            .select("skeleton", "ends"))
    hashed = map_batches(ends, _hash_ends, "skeleton long, ends_sha256 string")
    return nodes.join(hashed, "skeleton", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))


def prefix_nodes(turns: DataFrame, shards: int | None = None) -> DataFrame:
    """One row for each distinct opening of the rebuilt conversations (see ``rebuilt_conversations``).

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number
    of turns, ``n_convs`` how many begin so, ``n_children`` and ``n_leaves`` the next
    nodes and the childless nodes below.  ``saved_tokens`` is the text, in
    characters, that need not be processed again if the node and those below it
    are kept.  ``ends_sha256`` tells which conversations end there.

    Turns are in the order of ``turn``, null first; turns with the same number are
    in a fixed order of their content, and repeated rows are turns of their own.
    Null roles and texts count as empty.  Rows without a conversation id are left
    out.  An empty table has no nodes.  Other columns are ignored.  One task must
    hold the digests of a conversation's turns, but never its texts.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    paths = rebuilt_conversations(turns)
    ranged = paths.repartitionByRange(*[shards] if shards else [], "path", "conv_id")
    ranged = ranged.sortWithinPartitions("path", "conv_id").withColumn("shard", F.spark_partition_id().cast("long")).checkpoint()
    last = ranged.groupBy("shard").agg(F.max("path").alias("path"))
    skeleton = build_skeleton([bytes(row["path"]) for row in last.select("path").distinct().toLocalIterator()])
    done = map_batches(ranged, _walk(skeleton), SHARD).checkpoint()

    top = _skeleton_nodes(spark, skeleton, done).checkpoint()
    above = top.select("skeleton", F.col("conv_id").alias("above"))
    nodes = (done.where("kind = 'node'").join(above, "skeleton", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    return nodes.select(*NODE).unionByName(top.select(*NODE))


def conversation_prefixes(spark: SparkSession, location: str) -> DataFrame:
    """Prefix trie of all conversations."""
    return prefix_nodes(read_table(spark, location, "conversations"))
