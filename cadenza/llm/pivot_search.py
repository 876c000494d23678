"""Exact search for the vectors with the largest inner products, by pivot-table elimination.

All vectors get one more component that brings them to the same length; then a larger inner
product means a smaller distance, and distances obey the triangle inequality. Distances to a few
pivots are computed once per vector. For a query they bound the distance to every candidate from
below, so candidates are evaluated in the order of that bound, and the search ends exactly when
no candidate left can reach the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.blocks import by_task, together
from cadenza.workspace import checkpoint_root

PIVOTS = 16
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 16384
#: Candidates evaluated at once.
STEP = 256


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``v``: floor(scale * x) of each component as long.

    Leaves out rows whose id or vector is null or whose vector holds null or non-finite
    components. Of rows that share an id the one with the least vector stays.
    """
    x = F.col("embedding")
    bad = F.exists(x, lambda y: y.isNull() | F.isnan(y) | (F.abs(y) == float("inf")))
    whole = F.transform(x, lambda y: F.floor(y.cast("double") * scale).cast("long"))
    sound = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & ~F.coalesce(bad, F.lit(True)))
    return sound.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(whole).alias("v"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def top_products(vectors: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``v`` (array of long), ids unique. Queries are the rows whose id is
    divisible by ``every``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id. Vectors of different length count as filled up with zeros. Scores are exact
    as long as they fit in 64 bits.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.checkpoint()
    norm = F.aggregate("v", F.lit(0.0), lambda s, y: s + y.cast("double") * y)
    total, width, top = vectors.agg(F.count("*"), F.max(F.size("v")), F.max(norm)).first()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.zeros((len(chosen), width))
    for row, (_, v) in zip(pivots, chosen, strict=True):
        row[: len(v)] = v
    added = np.sqrt(np.maximum(top - (pivots**2).sum(1), 0))

    queries = F.pmod("vec_id", F.lit(every)) == 0
    q_blocks = -(-vectors.where(queries).count() // QUERY_BLOCK)
    c_blocks = -(-total // CANDIDATE_BLOCK)

    def dealt(rows: DataFrame, own: int, others: int, query: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(max(own, 1)))
        other = F.explode(F.sequence(F.lit(0), F.lit(max(others, 1) - 1)))
        pair = rows.select("vec_id", "v", block.alias("x"), other.alias("y"))
        task = F.col("x") * c_blocks + F.col("y") if query else F.col("y") * c_blocks + F.col("x")
        return pair.select(task.cast("long").alias("task"), F.lit(query).alias("query"), "vec_id", "v")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in by_task(batches):
            asks = task.column("query").to_numpy()
            ids, v = task.column("vec_id").to_numpy(), _matrix(task.column("v"), width)
            exact = v.astype(np.float64) if top < 2**53 else v
            yield _best(ids[asks], exact[asks], ids[~asks], exact[~asks], pivots, added, top, k)

    rows = dealt(vectors.where(queries), q_blocks, c_blocks, True).union(dealt(vectors, c_blocks, q_blocks, False))
    found = together(rows).mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _best(query_ids, queries, ids, candidates, pivots, added, top, k) -> pa.RecordBatch:
    """The k best candidates of each query within one block of candidates."""
    lengths = (candidates.astype(np.float64) ** 2).sum(1)
    own = np.sqrt(np.maximum(top - lengths, 0))
    table = np.sqrt(np.maximum(2 * (top - candidates @ pivots.T - own[:, None] * added), 0)).T.copy()
    asked = (queries.astype(np.float64) ** 2).sum(1)
    to_pivot = np.sqrt(np.maximum(asked[:, None] + top - 2 * (queries @ pivots.T), 0))
    slack = 1 + 1e-9 * top
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query, x, away, square in zip(query_ids, queries, to_pivot, asked, strict=True):
        gap = np.abs(table[0] - away[0])
        for row, d in zip(table[1:], away[1:], strict=True):
            np.maximum(gap, np.abs(row - d), out=gap)
        most = (square + top - gap**2) / 2 + slack
        most[ids == query] = -np.inf
        first = np.argpartition(-most, STEP)[:STEP] if len(most) > STEP else np.arange(len(most))
        first = first[most[first] > -np.inf]
        seen, scores = ids[first], candidates[first] @ x
        least = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
        rest = most >= least
        rest[first] = False
        rest = np.flatnonzero(rest & (most > -np.inf))
        rest = rest[np.argsort(-most[rest])]
        for at in range(0, len(rest), STEP):
            here = rest[at : at + STEP]
            if most[here[0]] < least:
                break
            new = candidates[here] @ x
            seen, scores = np.concatenate([seen, ids[here]]), np.concatenate([scores, new])
            if len(scores) > k:
                order = np.lexsort((seen, -scores))[:k]
                seen, scores = seen[order], scores[order]
                least = scores[-1]
        order = np.lexsort((seen, -scores))[:k]
        out.append((np.full(len(order), query), seen[order], scores[order].astype(np.int64)))
    columns = [np.concatenate(x) if out else np.empty(0, np.int64) for x in (zip(*out, strict=True) if out else ([], [], []))]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])
