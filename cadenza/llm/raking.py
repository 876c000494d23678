"""Mixing a corpus to target weights by iterative proportional fitting.

Sources, languages and topics each have a target share of the tokens. Raking scales the weights of
the cells (source, language, topic) to one set of shares after the other until all hold at once. A
document is then sampled with its cell's weight as probability, so the expected sample has the
target shares.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.rows import packed, unpacked
from cadenza.llm.words import mix as scramble
from cadenza.llm.words import slices, split_words, word_hashes
from cadenza.workspace import run_folder

MARGINS = ("source", "lang", "topic")
#: Topics are clusters of all documents by their words.
TOPICS, SKETCH, MEANS_ROUNDS = 8, 256, 30
#: Sketches and centres are whole numbers of these lengths. Their sums and products are exact, so topics
#: do not depend on how rows are partitioned.
LONG, FINE = 32_767, 1 << 20
#: Documents closer than this to a centre (1 - cosine) do not start another one.
APART = 1e-3
#: Up to so many cells are raked in one process and broadcast; more are raked as a table.
CELLS_AT_ONCE = 200_000
ROUNDS, CLOSE, SOFT = 500, 1e-9, 0.7


def word_sketches(texts: pa.Array) -> np.ndarray:
    """A short vector per text: its words, each added with a hashed sign at a hashed place; of length LONG."""
    words, n = word_hashes(texts)
    owner = np.repeat(np.arange(len(n)), n)
    place = owner * SKETCH + (words % np.uint64(SKETCH)).astype(np.int64)
    sign = ((words >> np.uint64(40)) & np.uint64(1)).astype(np.int64) * 2 - 1
    out = np.bincount(place, sign, len(n) * SKETCH).reshape(-1, SKETCH)
    return _scaled(out, LONG).astype(np.int16)


def _scaled(x: np.ndarray, length: int) -> np.ndarray:
    """Rows of ``x`` brought to ``length`` and rounded; rows of zeros stay."""
    return np.rint(x * (length / np.maximum(np.sqrt((x**2).sum(1, keepdims=True)), 1e-12)))


def _vectors(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.int16).reshape(-1, SKETCH).astype(float)


def topic_centres(sketches: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Centres of at most ``topics`` clusters (spherical k-means) of all ``sketches`` (``mark``, ``sketch``).

    Each first centre is a document drawn with a chance in proportion to its distance from those
    before it: every document waits for a time that its ``mark`` decides, and the first one is taken.
    """
    centres = np.zeros((0, SKETCH))

    def waiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _vectors(batch.column("sketch"))
                apart = 1 - (x @ centres.T).max(1, initial=0) / (LONG * FINE)
                apart[(apart < APART) | ~x.any(1)] = 0
                marks = batch.column("mark").to_numpy().view(np.uint64)
                chance = ((scramble(marks + np.uint64(len(centres))) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
                time = np.divide(-np.log(chance), apart, out=np.full(len(x), np.inf), where=apart > 0)
                first = int(time.argmin())
                if apart[first] > 0:
                    yield pa.RecordBatch.from_arrays([pa.array(time[first : first + 1]), batch.column("sketch")[first : first + 1]], ["time", "sketch"])

    while len(centres) < topics:
        first = sketches.mapInArrow(waiting, "time double, sketch binary").orderBy("time", "sketch").first()
        if first is None:
            break
        centres = np.concatenate([centres, _scaled(_vectors(pa.array([bytes(first.sketch)])), FINE)])

    def summing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), SKETCH))
        for batch in batches:
            x = _vectors(batch.column("sketch"))
            own = (x @ centres.T).argmax(1)
            sums += (own == np.arange(len(centres))[:, None]).astype(float) @ x
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.reshape(-1)[place].astype(np.int64))], ["place", "x"])

    for _ in range(MEANS_ROUNDS if len(centres) else 0):
        sums = np.zeros(centres.size)
        for place, x in sketches.mapInArrow(summing, "place long, x long").groupBy("place").agg(F.sum("x")).collect():  # topics * SKETCH rows at most
            sums[place] = x
        sums = sums.reshape(centres.shape)
        before, centres = centres, np.where(sums.any(1, keepdims=True), _scaled(sums, FINE), centres)
        if (before == centres).all():
            break
    return centres if len(centres) else np.zeros((1, SKETCH))


def rake(tokens: np.ndarray, cells: np.ndarray, targets: list[np.ndarray]) -> np.ndarray:
    """Probabilities for the ``tokens`` of each cell that bring every margin to its target tokens.

    ``cells[i]`` numbers the value of margin ``i`` for each cell. No cell can give more than it has: where
    targets ask for more, all of it is taken and the other cells make up for it as far as they can.
    """
    chance = np.ones(len(tokens))
    for _ in range(ROUNDS):
        before = chance.copy()
        for own, target in zip(cells, targets, strict=True):
            now = np.bincount(own, tokens * chance, len(target))
            chance = np.minimum(chance * np.divide(target, now, out=np.zeros(len(target)), where=now > 0)[own], 1)
        if np.allclose(before, chance, rtol=CLOSE, atol=0):
            break
    return chance


def softened(totals: Mapping[str, int], power: float = SOFT) -> dict[str, float]:
    """Target shares in proportion to the tokens to ``power``; below 1 it lifts what is rare."""
    weights = {key: float(n) ** power for key, n in totals.items()}
    return {key: x / (sum(weights.values()) or 1) for key, x in weights.items()}


def rake_table(cells: DataFrame, targets: Mapping[str, Mapping[str, float]], size: float) -> DataFrame:
    """``rake`` for any number of ``cells`` (the margins and their tokens ``n``): the margins and ``probability``."""
    spark, wanted = cells.sparkSession, {}
    total = cells.agg(F.sum("n")).first()[0]
    for margin in MARGINS:
        shares = cells.groupBy(margin).agg(F.pow(F.sum("n").cast("double"), F.lit(SOFT)).alias("share"))
        if targets.get(margin):
            given = spark.createDataFrame([(k, float(x)) for k, x in targets[margin].items()], f"{margin} string, share double")
            shares = shares.select(margin).join(given, margin, "left").fillna(0.0, ["share"])
        shares = shares.checkpoint()
        scale = size * total / (shares.agg(F.sum("share")).first()[0] or 1)
        wanted[margin] = shares.select(margin, (F.col("share") * scale).alias("target")), shares.count() <= CELLS_AT_ONCE
    cells, folder = cells.withColumn("probability", F.lit(1.0)), run_folder(spark, "raking")
    for i in range(ROUNDS):
        cells = cells.select(*MARGINS, "n", "probability", F.col("probability").alias("before"))
        for margin, (target, small) in wanted.items():
            now = cells.groupBy(margin).agg(F.sum(F.col("n") * F.col("probability")).alias("now")).join(target, margin)
            factor = now.select(margin, F.when(F.col("now") > 0, F.col("target") / F.col("now")).otherwise(0.0).alias("factor"))
            scaled = cells.join(F.broadcast(factor) if small else factor, margin)
            scaled = scaled.select(*MARGINS, "n", "before", F.least(F.col("probability") * F.col("factor"), F.lit(1.0)).alias("probability"))
            # Files, as a checkpoint hands on what the planner derived, which grows with every step.
            scaled.write.parquet(f"{folder}/{i}/{margin}")
            cells = spark.read.parquet(f"{folder}/{i}/{margin}")
        if cells.where(F.abs(F.col("before") - F.col("probability")) > CLOSE * F.col("probability")).isEmpty():
            break
    return cells.select(*MARGINS, "probability")


def mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, size: float = 0.7, seed: int = 1) -> DataFrame:
    """Sample a share ``size`` of all tokens in which sources, languages and topics have target shares.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang`` and may have more columns, which are kept. ``targets``
    gives shares per value of a margin; a margin that it lacks gets softened shares, and values
    without a target are left out of the sample. A null source or language is a value of its own,
    "". Adds ``topic``, ``n_tokens`` (words), ``probability`` and ``selected``, which replace columns of these names. The choice depends on id, text and
    ``seed`` only, so repeated rows stay or go together. Documents without words are kept: they
    change no share.
    """
    spark = docs.sparkSession

    @F.arrow_udf(T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("sketch", T.BinaryType())]))
    def described(texts: pa.Array) -> pa.Array:
        sizes, sketches = [], []
        for batch in slices(iter([pa.record_batch({"text": texts})])):
            sizes.append(split_words(batch.column("text"))[1])
            sketches += [x.tobytes() for x in word_sketches(batch.column("text"))]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *sizes]).astype(np.int64)), pa.array(sketches, pa.binary())], ["n_tokens", "sketch"])

    drawn = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    known = docs.select(
        packed(docs),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        described("text").alias("told"),
        drawn.alias("drawn"),
        F.xxhash64("doc_id", "text").alias("mark"),
    ).select("row", "source", "lang", "told.n_tokens", "told.sketch", "drawn", "mark")
    folder = run_folder(spark, "mixing")
    known.write.parquet(folder)
    known = spark.read.parquet(folder)
    centres = topic_centres(known.where("n_tokens > 0").select("mark", "sketch"))

    @F.arrow_udf(T.StringType())
    def nearest(sketches: pa.Array) -> pa.Array:
        return pa.array([f"topic{i}" for i in (_vectors(sketches) @ centres.T).argmax(1)], pa.string())

    known = known.withColumn("topic", nearest("sketch"))
    cells = known.where("n_tokens > 0")
    cells = cells.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("n")).checkpoint()
    if cells.count() <= CELLS_AT_ONCE:
        chances = _cell_chances(sorted(cells.collect()), targets or {}, size)
        weights = F.broadcast(spark.createDataFrame(chances, "source string, lang string, topic string, probability double"))
    else:
        weights = rake_table(cells, targets or {}, size)
    out = known.join(weights, list(MARGINS), "left")
    chance = F.when(F.col("n_tokens") == 0, F.lit(1.0)).otherwise(F.coalesce("probability", F.lit(0.0)))
    others = unpacked(docs, "topic", "n_tokens", "probability", "selected")
    return out.select(*others, "topic", "n_tokens", chance.alias("probability"), (F.col("drawn") < chance).alias("selected"))


def _cell_chances(cells: list, targets: Mapping[str, Mapping[str, float]], size: float) -> list[tuple]:
    tokens = np.array([row.n for row in cells], float)
    if not len(tokens):
        return []
    codes, wanted = [], []
    for i, margin in enumerate(MARGINS):
        coded = pa.array([row[i] for row in cells], pa.string()).dictionary_encode()
        values, own = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        now = dict(zip(values, np.bincount(own, tokens).tolist(), strict=True))
        shares = targets.get(margin) or softened(now)
        share = np.array([shares.get(x, 0.0) for x in values])
        codes.append(own)
        wanted.append(share / (share.sum() or 1) * size * tokens.sum())
    return [(row[0], row[1], row[2], float(p)) for row, p in zip(cells, rake(tokens, np.array(codes), wanted), strict=True)]
