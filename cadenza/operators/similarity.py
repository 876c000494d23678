"""Similar sets without comparing every pair: MinHash signatures, LSH banding and exact scores.

A signature has the least value of each of many hash functions over the set. Two sets agree on one of them with
a probability equal to their Jaccard similarity. Sets that agree on all rows of some band are candidates. Unlike sets
share common items too, so bands have four rows, which leaves few of those. Before the sets themselves are compared, one
bit of every hash (120 bytes a set) rules out nearly all other pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 4
BANDS = 240
HASHES = ROWS * BANDS
WORDS = HASHES // 64
BLOCK = 256  # sets hashed at a time, few enough for the processor's cache


def minhash_signatures(sets: DataFrame, entity: str, items: str) -> DataFrame:
    """``entity, size, bands, bits`` for rows with a non-empty array ``items`` of distinct 64-bit hashes."""
    rng = np.random.default_rng(7)
    flips, factors = rng.integers(0, 2**64, (2, HASHES), dtype=np.uint64)
    factors |= np.uint64(1)
    mix = np.uint64(0x9E3779B97F4A7C15)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                lists, n = block.column(1), block.num_rows
                sizes = np.diff(lists.offsets.to_numpy())
                values = lists.flatten().to_numpy().view(np.uint64)
                starts = np.cumsum(sizes) - sizes
                least = np.empty((HASHES, n), np.uint64)
                for k in range(HASHES):
                    least[k] = np.minimum.reduceat((values ^ flips[k]) * factors[k], starts)
                bands = np.zeros((BANDS, n), np.uint64)
                for row in range(ROWS):
                    bands = (bands ^ least[row::ROWS]) * mix
                    bands ^= bands >> np.uint64(32)
                bits = np.packbits((least * mix >> np.uint64(63)).astype(bool).T, axis=1)
                columns = [np.ascontiguousarray(c).view(np.int64) for c in (bands.T, bits)]
                arrays = [pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * c.shape[1], c.ravel()) for c in columns]
                yield pa.RecordBatch.from_arrays([block.column(0), pa.array(sizes, pa.int32()), *arrays], ["entity", "size", "bands", "bits"])

    return sets.select(F.col(entity).cast("string"), items).mapInArrow(sign, "entity string, size int, bands array<long>, bits array<long>")


def similar_sets(sets: DataFrame, entity: str, items: str, at_least: float) -> DataFrame:
    """Pairs ``a, b, jaccard`` (a < b) of sets whose similarity is ``at_least`` so much.

    ``items`` is an array of distinct 64-bit hashes. Scores are those of the whole sets. A pair at similarity 0.3 is
    found with a probability of 0.86, at 0.4 with 0.998.
    """
    sets = sets.select(F.col(entity).alias("entity"), F.col(items).alias("items")).persist()
    signed = minhash_signatures(sets, "entity", "items").persist()
    banded = signed.select("entity", "size", F.explode("bands").alias("band"))
    a, b = (banded.select("band", F.col("entity").alias(x), F.col("size").alias(f"size_{x}")) for x in "ab")
    near_in_size = F.least("size_a", "size_b") >= at_least * F.greatest("size_a", "size_b")
    pairs = a.join(b, "band").where((F.col("a") < F.col("b")) & near_in_size).select("a", "b").distinct()

    def with_both(pairs: DataFrame, of: DataFrame, column: str) -> DataFrame:
        for x in "ab":
            pairs = pairs.join(of.select(F.col("entity").alias(x), F.col(column).alias(f"{column}_{x}")), x)
        return pairs

    # Bits differ in half of the hashes on which two sets disagree; the limit lies over three deviations beyond that.
    differing = sum((F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(WORDS)), F.lit(0))
    share = (1 - at_least) / 2
    limit = HASHES * share + 3.3 * (HASHES * share * (1 - share)) ** 0.5
    likely = with_both(pairs, signed, "bits").where(differing <= limit).select("a", "b")
    both = with_both(likely, sets, "items")
    shared = F.size(F.array_intersect("items_a", "items_b"))
    scored = both.select("a", "b", (shared / (F.size("items_a") + F.size("items_b") - shared)).alias("jaccard"))
    return scored.where(F.col("jaccard") >= at_least)
