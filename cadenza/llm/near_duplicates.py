"""Near-duplicate documents: a multi-index Hamming join over b-bit MinHash signatures.

A signature has one 16-bit symbol per hash function: the low bits of the least hash value among
the document's shingles. Two documents of similarity J agree on a symbol with probability J, so
similar documents lie within a small Hamming distance. The signature is cut into CHUNKS chunks.
By the pigeonhole principle two signatures that differ in at most ``2 * CHUNKS - 1`` symbols have a
chunk with at most one error, and leaving out each symbol of a chunk in turn enumerates all such
errors as exact keys. With 8 chunks of 5 symbols every pair up to distance 15 of 40 shares a key;
a pair at similarity 0.8 lies beyond that with probability 0.003, a closer one hardly ever.

Sharing keys only makes candidate groups. Links are decided on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.blocks import block_tasks, by_task, together
from cadenza.llm.words import MIX_A, mix, shingle_hashes, slices
from cadenza.operators.graphs import connected_components
from cadenza.workspace import run_folder

CHUNKS, SYMBOLS = 8, 5
#: Documents compared at once; larger candidate groups are compared block by block.
BLOCK = 512


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_a`` and ``set_b`` (both equal for equal shingle sets) and ``keys``.

    ``keys`` are those of the signature. Documents without words have no keys and null sets.
    """
    seeds = mix(np.arange(1, CHUNKS * SYMBOLS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, n = shingle_hashes(batch.column("text"), width)
            there = n > 0
            starts = (np.cumsum(n) - n)[there]
            least = np.empty((len(starts), len(seeds)), np.uint64)
            sets = np.zeros(len(starts), np.uint64)
            if len(starts):
                for i, seed in enumerate(seeds):
                    least[:, i] = np.minimum.reduceat((values ^ seed) * MIX_A, starts)
                sets = [np.add.reduceat(mix(values ^ np.uint64(i)), starts) for i in (1, 2)]
            symbols = (mix(least) & np.uint64(0xFFFF)).reshape(-1, CHUNKS, SYMBOLS)
            keys = []
            for chunk in range(CHUNKS):
                for left_out in range(SYMBOLS):
                    key = np.full(len(starts), chunk * SYMBOLS + left_out + 1, np.uint64)
                    for i in range(SYMBOLS):
                        if i != left_out:
                            key = mix(key * np.uint64(5) + symbols[:, chunk, i])
                    keys.append(key)
            per = len(keys)
            flat = np.stack(keys, 1).reshape(-1).view(np.int64) if len(starts) else np.empty(0, np.int64)
            cuts = np.concatenate([[0], np.cumsum(np.where(there, per, 0))]).astype(np.int32)
            set_id = np.full((len(n), 2), 0, np.int64)
            if len(starts):
                set_id[there] = np.stack(sets, 1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n.astype(np.int64)),
                    pa.array(set_id[:, 0], mask=~there),
                    pa.array(set_id[:, 1], mask=~there),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(flat)),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "keys"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"
    )


def link_tasks(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the documents of each ``task`` in ``rows`` (``doc``, ``text``).

    Instead of every link, a task returns enough of them to connect all that are linked in it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in by_task(slices(batches)):
            sets: list[np.ndarray] = []
            for batch in task.to_batches():
                values, n = shingle_hashes(batch.column("text"), width)
                sets += np.split(values, np.cumsum(n)[:-1])
            yield _links(task.column("doc").to_numpy(), sets, percent)

    return together(rows.select("task", "doc", "text")).mapInArrow(run, "a long, b long")


def _links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> pa.RecordBatch:
    """Links that connect every linked pair among ``sets``, found from exact intersection sizes."""
    size = np.array([len(x) for x in sets])
    owner, values = np.repeat(np.arange(len(sets)), size), np.concatenate(sets)
    a, b = [], []
    # What no other document here holds cannot be in an intersection. A document with too many
    # such shingles has no link; leaving it out may make others' shingles unique in turn.
    while True:
        _, codes, times = np.unique(values, return_inverse=True, return_counts=True)
        shared = times[codes] > 1
        common = np.bincount(owner[shared], minlength=len(sets))
        hopeful = 100 * common >= percent * size
        keep = shared & hopeful[owner]
        if keep.all():
            break
        owner, values = owner[keep], values[keep]
    left = np.unique(owner)
    if len(left) > 1:
        at = np.searchsorted(left, owner)
        _, codes = np.unique(values, return_inverse=True)
        both = np.zeros((len(left), len(left)), np.float32)
        for first in range(0, codes.max() + 1, 8192):
            here = (codes >= first) & (codes < first + 8192)
            holds = np.zeros((len(left), 8192), np.float32)
            holds[at[here], codes[here] - first] = 1
            both += holds @ holds.T
        n = size[left]
        linked = 100 * both >= percent * (n[:, None] + n[None, :] - both)
        group = np.full(len(left), -1)
        for i in range(len(left)):
            if group[i] >= 0:
                continue
            group[i], edge = i, [i]
            while edge:
                x = edge.pop()
                new = np.flatnonzero(linked[x] & (group < 0))
                group[new] = i
                edge += new.tolist()
                a += [ids[left[x]]] * len(new)
                b += ids[left[new]].tolist()
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or over others, by similar shingle sets.

    ``docs`` has ``doc_id`` and ``text``. A set holds the distinct shingles of ``width`` words; two
    documents are linked when the intersection is at least ``percent`` per cent of the union.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (least id in the group) and ``kept``
    (true for that document). A text that is null or has no words is a group of its own. Repeated
    rows get the same result each. Rows without an id take no part: their ``component_id`` is null
    and they are kept.

    Documents with equal sets are compared once, however many they are.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    sketch(docs, width).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    named = sketches.where(F.col("doc_id").isNotNull() & F.col("set_a").isNotNull())
    equal = named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc"))
    equal.write.parquet(f"{folder}/equal")
    equal = spark.read.parquet(f"{folder}/equal")

    keyed = (
        named.join(equal.withColumnRenamed("doc", "doc_id"), ["set_a", "set_b", "doc_id"], "left_semi")
        .select(F.col("doc_id").alias("doc"), F.explode("keys").alias("key"))
    )
    first = keyed.groupBy("key").agg(F.min("doc").alias("a"), F.max("doc").alias("z")).where("a < z").select("key", "a")
    met = keyed.join(first, "key").where("a < doc").select("a", F.col("doc").alias("b")).distinct().checkpoint()
    candidates = connected_components(met, met.select(F.col("a").alias("v")).union(met.select("b")))

    tasks = block_tasks(candidates.withColumnRenamed("v", "doc"), "label", "doc", BLOCK).select("doc", "task")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    links = link_tasks(tasks.join(texts, "doc"), width, percent)
    groups = connected_components(links, equal.select(F.col("doc").alias("v"))).withColumnRenamed("v", "doc")
    groups = equal.join(groups, "doc").select("set_a", "set_b", "label")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id"))
    return sketches.join(groups, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
