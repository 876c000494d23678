"""Near-duplicate vectors, found with cross-polytope hashing.

A fast Hadamard rotation with random signs turns a unit vector; its bucket is the nearest vertex
of the cross-polytope, the largest component with its sign. Each table joins two such rotations.
Multiprobe: a vector also enters the buckets of its second-nearest vertices. Only vectors that
meet in a bucket are compared, by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.blocks import block_tasks, by_task, together
from cadenza.operators.graphs import connected_components
from cadenza.workspace import checkpoint_root

TABLES, PROBES = 6, 4
BLOCK = 1024


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform over the rows of ``x``."""
    n, width = x.shape
    for sign in signs:
        x, step = x * sign, 1
        while step < width:
            pairs = x.reshape(n, -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
            step *= 2
    return x


def _vertices(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and second-nearest vertex of each row."""
    size = np.abs(x)
    rows = np.arange(len(x))
    first = size.argmax(1)
    size[rows, first] = -1
    second = size.argmax(1)
    return first * 2 + (x[rows, first] < 0), second * 2 + (x[rows, second] < 0)


def buckets(vectors: np.ndarray, seed: int = 7) -> np.ndarray:
    """Bucket numbers of each row, ``TABLES`` times ``PROBES``; a number names its table too."""
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), width))
    x[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (TABLES, 2, 3, width))
    out = np.empty((len(x), TABLES, PROBES), np.int64)
    for t in range(TABLES):
        (a, a2), (b, b2) = (_vertices(_rotate(x, signs[t, i])) for i in (0, 1))
        for p, (left, right) in enumerate(((a, b), (a2, b), (a, b2), (a2, b2))):
            out[:, t, p] = (t * 2 * width + left) * 2 * width + right
    return out


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), max(1, sizes.max(initial=1))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.sqrt((out**2).sum(1, keepdims=True))


def vector_duplicates(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per row: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (least id reachable over links) and
    ``kept`` (true where that is its own id). Vectors without a label, null and zero vectors, and those
    with null or non-finite components link with nothing. Shorter vectors count as filled up with
    zeros. Equal vectors are compared once, however many they are. A null id is never linked.
    """
    checkpoint_root(vectors.sparkSession)
    x = F.col("embedding")
    bad = F.exists(x, lambda y: y.isNull() | F.isnan(y) | (F.abs(y) == float("inf")))
    sound = F.coalesce(~bad & F.exists(x, lambda y: y != 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.when(sound, x).alias("embedding"))
    equal = rows.where(F.col("embedding").isNotNull()).groupBy("label", "embedding").agg(F.min("vec_id").alias("v"), F.count("*").alias("times"))
    equal = equal.checkpoint()
    links = _links(equal, least).checkpoint()
    counts = links.groupBy("v").agg(F.sum("n").alias("n"))
    groups = connected_components(links.select(F.col("v").alias("a"), F.col("root").alias("b")), equal.select("v"))
    known = equal.join(groups.withColumnRenamed("label", "component"), "v").join(counts, "v", "left")
    known = known.select("label", "embedding", "component", (F.col("times") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _links(equal: DataFrame, least: float) -> DataFrame:
    """``v``, ``n`` (vectors linked with it, as found in one bucket) and ``root`` (one it is connected with)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = buckets(_unit(batch.column("embedding")))
                flat = pa.array(codes.reshape(-1))
                ends = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * TABLES * PROBES)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, flat)], [*batch.schema.names, "codes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in by_task(batches):
            if task.num_rows > 1:
                yield _compare(task, least)

    rows = equal.mapInArrow(hashed, T.StructType([*equal.schema, T.StructField("codes", T.ArrayType(T.LongType()))]))
    rows = rows.withColumn("code", F.explode(F.array_distinct("codes"))).withColumn("bucket", F.xxhash64("label", "code"))
    return together(block_tasks(rows, "bucket", "v", BLOCK)).mapInArrow(compare, "v long, n long, root long")


def _compare(task: pa.Table, least: float) -> pa.RecordBatch:
    """Links of one task. A pair that meets in several buckets counts in the least of these only."""
    x, v, times = _unit(task.column("embedding")), task.column("v").to_numpy(), task.column("times").to_numpy()
    code = task.column("code")[0].as_py()
    codes = task.column("codes").combine_chunks().flatten().to_numpy().reshape(len(v), -1)
    near = np.triu(x @ x.T >= least, 1)
    if task.column("cross")[0].as_py():
        block = task.column("block").to_numpy()
        near &= block[:, None] != block[None, :]
    a, b = np.nonzero(near)
    first = np.ones(len(a), bool)
    for p in range(codes.shape[1]):
        own = codes[a, p]
        first &= ~((own < code) & (codes[b] == own[:, None]).any(1))
    n = np.bincount(a[first], times[b[first]], len(v)) + np.bincount(b[first], times[a[first]], len(v))
    linked = np.flatnonzero(near.any(0) | near.any(1))
    root = np.arange(len(v))
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return pa.RecordBatch.from_arrays(
        [pa.array(v[linked]), pa.array(n[linked].astype(np.int64)), pa.array(v[root[linked]])], ["v", "n", "root"]
    )
