"""Grading documents with an ordinal regression on hashed text.

Grades are ordered. A cumulative-link model gives every document one score, the sum of the weights of
its hashed features, and cuts the line of scores at ordered thresholds: the probability of a grade
of at most ``k`` is the logistic function of ``threshold_k - score``. So all grades share the weights, and
both the expected grade and the probability of reaching a given grade follow from one score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.rows import packed, unpacked
from cadenza.llm.words import hash_strings, slices, split_words

WEIGHTS = 1 << 18
#: Graded documents the model is fitted on, chosen by a hash of their ids; about 20 MB of text.
FITTED = 6_000
STEPS, RATE, SHRINK = 100, 0.05, 1e-4
#: Features of fewer fitted documents get no weight, so that no document is learned by heart.
LEAST_DOCUMENTS = 5


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text as places in the weights, and their number for each text.

    Features are words, their first four and last three characters, and how repetitive the text is.
    """
    words, n = split_words(texts)
    coded = words.dictionary_encode()
    shown = coded.dictionary
    parts = [shown, pc.binary_join_element_wise("^", pc.utf8_slice_codeunits(shown, 0, 4), ""), pc.binary_join_element_wise("$", pc.utf8_slice_codeunits(shown, -3), "")]
    owner, codes = np.repeat(np.arange(len(n)), n), coded.indices.to_numpy()
    pairs = np.unique(owner * max(1, len(shown)) + codes)
    owner, codes = np.divmod(pairs, max(1, len(shown)))
    distinct = np.bincount(owner, minlength=len(n)) / np.maximum(n, 1)
    shape = np.minimum((distinct * 10).astype(np.int64), 10) * 12 + np.minimum(np.log2(n + 1).astype(np.int64), 11)
    places = [(hash_strings(x) % np.uint64(WEIGHTS - 256)).astype(np.int64)[codes] + 256 for x in parts]
    keys = np.concatenate([np.arange(len(n)) * WEIGHTS + shape, *(owner * WEIGHTS + x for x in places)])
    owner, place = np.divmod(np.unique(keys), WEIGHTS)
    return place, np.bincount(owner, minlength=len(n))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of the hashed features and ascending thresholds between the grades 0, 1, 2 ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, place: np.ndarray, n: np.ndarray) -> np.ndarray:
        """For each text and threshold, the probability of a grade above it."""
        score = np.bincount(np.repeat(np.arange(len(n)), n), self.weights[place], len(n))
        return _logistic(score[:, None] - self.thresholds)


def fit(place: np.ndarray, n: np.ndarray, grade: np.ndarray, grades: int) -> OrdinalModel:
    """Maximum likelihood with shrunken weights, by gradient steps over all rows (Adam)."""
    owner = np.repeat(np.arange(len(n)), n)
    common = np.bincount(place, minlength=WEIGHTS)[place] >= LEAST_DOCUMENTS
    owner, place = owner[common], place[common].astype(np.int64)
    size = WEIGHTS + grades - 1
    # The first threshold, then the logarithms of the gaps between thresholds, keep them in order.
    x, first, second = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, STEPS + 1):
        gaps = np.exp(x[WEIGHTS + 1 :])
        cuts = np.concatenate([[-np.inf], x[WEIGHTS] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(owner, x[place], len(n))
        upper, lower = _logistic(cuts[grade + 1] - score), _logistic(cuts[grade] - score)
        upper[grade == grades - 1], lower[grade == 0] = 1, 0
        chance = np.maximum(upper - lower, 1e-12)
        slope = np.zeros(size)
        slope[:WEIGHTS] = np.bincount(place, (1 - upper - lower)[owner], WEIGHTS)
        moved = np.bincount(grade, upper * (1 - upper) / chance, grades)[:-1] - np.bincount(grade, lower * (1 - lower) / chance, grades)[1:]
        later = np.cumsum(moved[::-1])[::-1]
        slope[WEIGHTS] = -later[0]
        slope[WEIGHTS + 1 :] = -later[1:] * gaps
        slope = slope / len(n)
        slope[:WEIGHTS] += SHRINK * x[:WEIGHTS]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        x -= RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(x[:WEIGHTS].astype(np.float32), x[WEIGHTS] + np.concatenate([[0], np.cumsum(np.exp(x[WEIGHTS + 1 :]))]))


def fit_model(docs: DataFrame, ratings: DataFrame, grades: int, fitted: int = FITTED) -> OrdinalModel:
    """Fit on at most ``fitted`` of the documents that ``ratings`` (``doc_id``, ``grade``) covers.

    Ratings with a null id or a null grade, or one outside 0 to ``grades - 1``, are left out; of several
    for one document the lowest counts. Without any usable rating every grade above 0 is as likely
    as not.
    """
    sound = ratings.where(F.col("doc_id").isNotNull() & F.col("grade").between(0, grades - 1))
    sample = sound.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("grade").cast("int").alias("grade"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fitted)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id")
    # Repeated ids must not let the sample grow beyond its bound.
    texts = texts.orderBy(F.xxhash64("doc_id"), F.xxhash64("text")).limit(fitted)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            place, n = features(batch.column("text"))
            ends = pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.ListArray.from_arrays(ends, pa.array(place.astype(np.int32)))], ["grade", "place"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [x for x in batches if x.num_rows]
        if rows:
            table = pa.Table.from_batches(rows).combine_chunks()
            lists = table.column("place").combine_chunks()
            model = fit(lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()), table.column("grade").to_numpy(), grades)
            yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "thresholds": [model.thresholds.tobytes()]})

    fits = texts.select("text", "grade").mapInArrow(coded, "grade int, place array<int>").coalesce(1)
    row = fits.mapInArrow(learn, "weights binary, thresholds binary").first()
    if row is None:
        return OrdinalModel(np.zeros(WEIGHTS, np.float32), np.zeros(grades - 1))
    return OrdinalModel(np.frombuffer(row.weights, np.float32), np.frombuffer(row.thresholds, np.float64))


def grade_documents(docs: DataFrame, model: OrdinalModel, least: int, chance: float = 0.5) -> DataFrame:
    """All columns of ``docs`` with ``expected_grade``, ``p_grade`` and ``kept``, which replace columns of these names.

    ``p_grade`` is the probability that the document reaches grade ``least``; it is kept from ``chance`` on. A
    null text counts as empty and is graded like one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def above(texts: pa.Array) -> pa.Array:
        parts = [shared.value.above(*features(x.column("text"))) for x in slices(iter([pa.record_batch({"text": texts})]))]
        table = np.concatenate(parts) if parts else np.zeros((0, len(shared.value.thresholds)))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]), pa.array(table.reshape(-1)))

    graded = docs.select(packed(docs), above("text").alias("above"))
    reached = F.col("above")[least - 1]
    total = F.aggregate("above", F.lit(0.0), lambda x, y: x + y)
    others = unpacked(docs, "expected_grade", "p_grade", "kept")
    return graded.select(*others, total.alias("expected_grade"), reached.alias("p_grade"), (reached >= chance).alias("kept"))
