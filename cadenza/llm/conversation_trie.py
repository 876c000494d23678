"""The prefix trie of all conversations: what they share from their first turn on.

A conversation is a path of turns from the root, and each node stands for the conversations that begin
with its path. The paths are sorted and cut into ranges, the shards. In sorted order the members of a
node lie next to each other, so a node has members in several shards only if its path leads across a
border between two of them. These paths form the skeleton: a small trie that every shard knows.

Each shard walks its sorted paths once and finishes all other nodes by itself. For a node of the skeleton
it hands out what it knows, and these partial results are added up.

Equal conversations are sorted by id and may fill any number of shards, so no conversation and no
first turn is too common.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.workspace import checkpoint_root, run_folder

#: Bytes that stand for one turn in a path.
STEP = 16
#: Ids that are joined into one text before they are handed out.
IDS_AT_ONCE = 20_000
BATCH = 10_000
NODE = "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"
PART = "shard int, piece int, last_bytes long, ids string"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, its ``path`` of hashed turns and the UTF-8 ``sizes`` of their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat_ws(":", F.octet_length(role).cast("string"), role, text)))
    said = turns.where("conv_id is not null").select("conv_id", F.struct("turn", digest.alias("step"), F.octet_length(text).alias("size")).alias("said"))
    paths = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    paths = paths.select("conv_id", F.array_join(F.transform("said", lambda x: F.hex(x["step"])), "").alias("path"), F.col("said.size").alias("sizes"))
    if conversations is not None:
        paths = conversations.where("conv_id is not null").select("conv_id").distinct().join(paths, "conv_id", "left")
    return paths.select(F.col("conv_id").cast("long"), F.unhex(F.coalesce("path", F.lit(""))).alias("path"), F.coalesce("sizes", F.array().cast("array<int>")).alias("sizes"))


def _child(node: bytes, step: bytes) -> bytes:
    """The id of the node that a turn leads to; the root's id is empty."""
    return hashlib.blake2b(node + step, digest_size=16).digest()


def splitter_skeleton(shards: DataFrame) -> set[bytes]:
    """The nodes on the borders between shards: all prefixes that the last path of one and the first of the next share."""
    borders = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard").collect()
    skeleton = set()
    for before, after in zip(borders, borders[1:], strict=False):
        shared = os.path.commonprefix([bytes(before.last), bytes(after.first)])
        node = b""
        skeleton.add(node)
        for at in range(0, len(shared) - STEP + 1, STEP):
            node = _child(node, shared[at : at + STEP])
            skeleton.add(node)
    return skeleton


@dataclass
class _Open:
    """A node whose members are still being read."""

    node: bytes
    conv_id: int
    size: int
    split: bool
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    digest: object = None
    pieces: int = 0
    children: list[dict] = field(default_factory=list)


class _Walk:
    """One pass over the sorted paths of a shard, holding the nodes from the root to the current path."""

    def __init__(self, skeleton: set[bytes]) -> None:
        self.skeleton, self.open, self.path, self.shard = skeleton, [], b"", 0
        self.nodes: list[dict] = []

    def add(self, conv_id: int, path: bytes, sizes: list[int]) -> None:
        shared = len(os.path.commonprefix([self.path, path])) // STEP
        while len(self.open) > shared + 1:
            self.close()
        for depth in range(len(self.open), len(path) // STEP + 1):
            node = _child(self.open[-1].node, path[(depth - 1) * STEP : depth * STEP]) if depth else b""
            self.open.append(_Open(node, conv_id, sizes[depth - 1] if depth else 0, node in self.skeleton))
        for node in self.open:
            node.n_convs += 1
            node.conv_id = min(node.conv_id, conv_id)
        self.path = path
        self.open[-1].ends.append(conv_id)
        if len(self.open[-1].ends) == IDS_AT_ONCE:
            self.put_ends(self.open[-1])

    def put_ends(self, node: _Open) -> None:
        """Digest the ids gathered so far or, for a node of the skeleton, hand them out."""
        if not node.ends:
            return
        ids, node.ends = ",".join(map(str, node.ends)), []
        if node.split:
            self.nodes.append({"node": node.node, "shard": self.shard, "piece": node.pieces, "ids": ids})
        else:
            node.digest = node.digest or hashlib.sha256()
            node.digest.update(("," if node.pieces else "").encode() + ids.encode())
        node.pieces += 1

    def close(self) -> None:
        node = self.open.pop()
        self.put_ends(node)
        above = self.open[-1] if self.open else None
        out = {"node": node.node, "parent": above and above.node, "depth": len(self.open), "conv_id": node.conv_id, "n_convs": node.n_convs, "n_children": node.n_children}
        if node.split:
            # Its own savings and whether it is a leaf are known only when all shards are added up.
            out |= {"n_leaves": node.n_leaves, "saved_bytes": node.saved, "last_bytes": node.size, "shard": self.shard}
        else:
            saved, leaves = node.saved + (node.n_convs - 1) * node.size, node.n_leaves or 1
            out |= {"n_leaves": leaves, "saved_bytes": saved, "ends_sha256": (node.digest or hashlib.sha256()).hexdigest()}
            if above:
                above.n_children += 1
                above.n_leaves += leaves
                above.saved += saved
        for child in node.children:
            child["parent_conv_id"] = node.conv_id
        self.nodes += node.children
        if above and not above.split and not node.split:
            above.children.append(out)  # until the smallest id of its parent is known
        else:
            self.nodes.append(out)


def walk_shards(shards: DataFrame, skeleton: set[bytes]) -> DataFrame:
    """Finished nodes, partial results of the skeleton (with ``last_bytes``) and its ``ids``, in one table."""
    known = shards.sparkSession.sparkContext.broadcast(skeleton)
    schema = f"{NODE}, {PART}"
    empty = {x.split()[0]: None for x in schema.split(", ")}
    types = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    layout = pa.schema([(x.split()[0], types[x.split()[1]]) for x in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = _Walk(known.value)

        def ready(least: int) -> Iterator[pa.RecordBatch]:
            while len(walk.nodes) > least:
                yield pa.RecordBatch.from_pylist([empty | x for x in walk.nodes[:BATCH]], schema=layout)
                del walk.nodes[:BATCH]

        for batch in batches:
            for row in batch.to_pylist():
                walk.shard = row["shard"]
                walk.add(row["conv_id"], row["path"], row["sizes"])
                yield from ready(BATCH)
        while walk.open:
            walk.close()
        yield from ready(0)

    return shards.mapInArrow(run, schema)


def _ends_digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node of the skeleton, read piece by piece in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        layout = pa.schema([("node", pa.binary()), ("digest", pa.string())])
        for batch in batches:
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if key != node:
                    if node is not None:
                        yield pa.RecordBatch.from_pylist([{"node": node, "digest": digest.hexdigest()}], schema=layout)
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "digest": digest.hexdigest()}], schema=layout)

    return pieces.select("node", "shard", "piece", "ids").repartition("node").sortWithinPartitions("node", "shard", "piece").mapInArrow(run, "node binary, digest string")


def _add_up(parts: DataFrame) -> list[dict]:
    """The finished nodes of the skeleton, the deepest first: partial results by node, then up the trie.

    The skeleton has at most one path per border between shards, so its sums fit the driver.
    """
    sums = parts.groupBy("node", "parent", "depth").agg(
        *(F.min(x).alias(x) for x in ("conv_id", "last_bytes")), *(F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_bytes"))
    )
    nodes = {bytes(x.node): x.asDict() for x in sums.collect()}
    deepest_first = sorted(nodes.values(), key=lambda x: -x["depth"])
    for x in deepest_first:
        x["n_leaves"] = x["n_leaves"] if x["n_children"] else 1
        x["saved_bytes"] += (x["n_convs"] - 1) * x.pop("last_bytes")
        above = nodes.get(bytes(x["parent"])) if x["parent"] is not None else None
        x["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += x["n_leaves"]
            above["saved_bytes"] += x["saved_bytes"]
    return deepest_first


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """One row per node of the trie of conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by
    ``turn``, null first; turns of one number, repeated rows included, are all kept, in an order that
    depends on their contents alone. A null role or text counts as empty; rows without ``conv_id`` are left
    out. ``conversations`` may add ids that have no turns. An empty table has no nodes.

    * ``node`` and ``parent`` name nodes by a hash of their path; ``depth`` is 0 for the root.
    * ``conv_id`` and ``parent_conv_id``: the smallest conversation through the node and through its parent.
    * ``n_convs`` conversations go through it; it has ``n_children`` and, below it or itself, ``n_leaves``.
    * ``saved_bytes``: what the texts of its subtree would save if each were stored once per node.
    * ``ends_sha256``: SHA-256 of the ids of the conversations that end there, ascending, with commas between.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    paths = conversation_paths(turns, conversations)
    ranges = (shards,) if shards else ()
    paths = paths.repartitionByRange(*ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    sorted_paths = paths.withColumn("shard", F.spark_partition_id()).checkpoint()
    folder = run_folder(spark, "conversation_trie")
    walk_shards(sorted_paths, splitter_skeleton(sorted_paths)).write.parquet(folder)
    walked = spark.read.parquet(folder)
    columns = [x.split()[0] for x in NODE.split(", ")]
    skeleton = _add_up(walked.where("last_bytes is not null"))
    if not skeleton:
        return walked.select(columns)
    top = spark.createDataFrame([[x.get(c) for c in columns] for x in skeleton], NODE)
    digests = _ends_digests(walked.where("ids is not null"))
    none = F.lit(hashlib.sha256().hexdigest())
    top = top.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("digest", none)).select(columns)
    above = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    local = walked.where("ids is null and last_bytes is null").join(above, "parent", "left")
    return local.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(columns).union(top)
