"""The trie of conversations that start with the same turns.

A conversation is the path of its turns' digests. Paths are dealt by range to
shards, so all conversations below a node lie in neighbouring shards. Only the
prefixes of the splitters between the shards, the skeleton, can have members in
several shards. Every shard reads its paths in order and finishes all other
nodes by itself; for the skeleton it returns partial aggregates, which are then
reduced and folded up. The skeleton's size depends on the number of shards, not
on the conversations.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carbonlens.llm.shared import WORD, stored

DIGEST = 16                 # bytes of a turn in a path
SHARD_PATHS = 100_000       # about so many conversations are dealt to a shard
PATHS_PER_SPLITTER = 20     # sampled to choose a splitter
SPLITTER_TURNS = 32         # a splitter is cut there; cut or not, it separates two ranges
NODE = "depth long, first long, parent_first long, members long, children long, leaves long, saved long, ends_sha256 string"
PARTIAL = "path binary, words long"


@dataclass
class Node:
    """What the paths read so far say about one node and what is below it."""

    path: bytes
    words: int
    first: int | None = None
    members: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0              # below the node; its own part is added when it ends
    ends: object = None         # running digest of the ids that end here
    open_rows: list = field(default_factory=list)  # finished children, which wait for this node's first id

    def ends_sha256(self) -> str | None:
        return self.ends.hexdigest() if self.ends else None

    def end_here(self, conversation: int) -> None:
        if self.ends:
            self.ends.update(b",%d" % conversation)
        else:
            self.ends = hashlib.sha256(b"%d" % conversation)


def prefixes(path: bytes) -> list[bytes]:
    return [path[:end] for end in range(0, len(path) + 1, DIGEST)]


def finished_nodes(rows: Iterator[tuple[int, bytes, list[int]]], skeleton: set[bytes]) -> Iterator[tuple[bytes | None, Node | tuple]]:
    """Nodes of conversations that come sorted by path and id.

    Yields (parent's path, row of NODE without the parent's first id) for the
    topmost nodes outside the skeleton, (None, row) for those below them, and
    (path, Node) for the partial aggregates of skeleton nodes.
    """
    stack: list[Node] = []

    def close() -> Iterator:
        node = stack.pop()
        above = stack[-1] if stack else None
        for row in node.open_rows:
            yield None, (row[0], row[1], node.first, *row[3:])
        if above:
            above.members += node.members
            above.first = node.first if above.first is None else min(above.first, node.first)
        if node.path in skeleton:
            yield node.path, node
            return
        node.saved += (node.members - 1) * node.words
        node.leaves = node.leaves or 1
        row = (len(node.path) // DIGEST, node.first, None, node.members, node.children, node.leaves, node.saved, node.ends_sha256())
        above.children += 1
        above.leaves += node.leaves
        above.saved += node.saved
        if above.path in skeleton:
            yield above.path, row
        else:
            above.open_rows.append(row)

    for conversation, path, words in rows:
        while stack and not path.startswith(stack[-1].path):
            yield from close()
        for depth in range(len(stack), len(path) // DIGEST + 1):
            stack.append(Node(path[:depth * DIGEST], words[depth - 1] if depth else 0))
        node = stack[-1]
        node.members += 1
        node.first = conversation if node.first is None else min(node.first, conversation)
        node.end_here(conversation)
    while stack:
        yield from close()


def _shard_nodes(skeleton):
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conversation", "path", "words"))))
        out = []
        for path, found in finished_nodes(rows, skeleton.value):
            if isinstance(found, Node):
                found = (None, found.first, None, found.members, found.children, found.leaves, found.saved, found.ends_sha256(), path, found.words)
            else:
                found = (*found, path, None)
            out.append(found)
            if len(out) == 10_000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)
    return nodes


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in f"{NODE}, {PARTIAL}".split(", ")]
    kinds = {"ends_sha256": pa.string(), "path": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names, zip(*rows))], names)


def reduced_skeleton(partials: list) -> dict[bytes, tuple]:
    """Rows of NODE for the skeleton nodes, from their summed partial aggregates."""
    nodes = {bytes(p["path"]): p.asDict() for p in partials}
    for path in sorted(nodes, key=len, reverse=True):
        node = nodes[path]
        node["saved"] += (node["members"] - 1) * node["words"]
        node["leaves"] = node["leaves"] or 1
        if path:
            above = nodes[path[:-DIGEST]]
            node["parent_first"] = above["first"]
            above["children"] += 1
            above["leaves"] += node["leaves"]
            above["saved"] += node["saved"]
    return {path: (len(path) // DIGEST, n["first"], n.get("parent_first"), n["members"], n["children"], n["leaves"], n["saved"], n["ends_sha256"])
            for path, n in nodes.items()}


def prefix_trie(conversations: DataFrame, id_column: str = "conv_id", turns_column: str = "turns") -> DataFrame:
    """One row for each distinct sequence of first turns.

    ``conversations`` has an integer id and an array of structs with ``role``
    and ``text``. A node of depth d stands for the first d turns of its
    members; the root, of depth 0, for all conversations. Returns:

    * ``conv_id``: smallest member, ``depth``, ``parent_conv_id``: smallest
      member of the node above (null for the root);
    * ``n_convs``: members, ``n_children``, ``n_leaves``: nodes without children
      in the subtree, the node included;
    * ``saved_tokens``: words that need no second pass if equal starts are
      computed once: over the subtree, (members - 1) times the words of the
      node's last text;
    * ``ends_sha256``: digest of the ids of the conversations that end here, in
      ascending order and joined by commas.

    A null role or text counts as empty, a null array as a conversation without
    turns. Repeated rows are members of their own. Rows with a null id are left
    out, as no node could name them. Other columns are ignored; an empty table
    gives an empty result.
    """
    spark, text = conversations.sparkSession, lambda turn, name: F.coalesce(turn[name], F.lit(""))
    turns = F.coalesce(F.col(turns_column), F.array())
    digest = lambda turn: F.md5(F.concat(F.length(text(turn, "role")).cast("string"), F.lit(":"), text(turn, "role"), text(turn, "text")))
    paths = conversations.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conversation"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda turn: F.regexp_count(text(turn, "text"), F.lit(WORD))).alias("words"))
    paths = stored(paths, "conversation-paths")

    count = paths.count()
    shards = 1 + count // SHARD_PATHS
    sample = paths.select(F.substring("path", 1, SPLITTER_TURNS * DIGEST).alias("path")).where(
        F.rand(11) < min(1.0, shards * PATHS_PER_SPLITTER / max(count, 1))) if shards > 1 else paths.limit(0)
    sampled = sorted(bytes(r["path"]) for r in sample.collect())
    splitters = sorted({sampled[len(sampled) * i // shards] for i in range(1, shards)} if sampled else ())
    skeleton = spark.sparkContext.broadcast({b"", *(p for s in splitters for p in prefixes(s))})

    shard = F.udf(lambda path: bisect_right(splitters, bytes(path)), "int", useArrow=True)
    dealt = paths.withColumn("shard", shard("path") if splitters else F.lit(0)).repartition(shards, "shard").sortWithinPartitions("path", "conversation")
    found = stored(dealt.select("conversation", "path", "words").mapInArrow(_shard_nodes(skeleton), f"{NODE}, {PARTIAL}"), "trie-nodes")

    partials = found.where("depth is null").groupBy("path").agg(
        F.min("first").alias("first"), F.max("words").alias("words"), F.max("ends_sha256").alias("ends_sha256"),
        *(F.sum(c).alias(c) for c in ("members", "children", "leaves", "saved")))
    skeleton_rows = reduced_skeleton(partials.collect())  # at most shards x SPLITTER_TURNS rows
    tops = spark.createDataFrame([(bytearray(path), row[1]) for path, row in skeleton_rows.items()], "path binary, top_first long")
    local = found.where("depth is not null").join(F.broadcast(tops), "path", "left").withColumn("parent_first", F.coalesce("top_first", "parent_first"))
    names = [part.split()[0] for part in NODE.split(", ")]
    nodes = local.select(names).union(spark.createDataFrame(list(skeleton_rows.values()), NODE))
    return nodes.select(
        F.col("first").alias("conv_id"), "depth", F.col("parent_first").alias("parent_conv_id"), F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
