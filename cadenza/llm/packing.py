"""Packing documents into training sequences of fixed length by bin completion.

How many pieces there are of each length is a table of at most ``capacity`` numbers, whatever
the size of the corpus. The search for a packing works on that table alone and returns patterns
(which lengths share a sequence, and how often); the pieces then find their places in parallel.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.tokenizing import TEXT_BYTES, encoder
from cadenza.llm.words import slices
from cadenza.workspace import run_folder

#: The search looks at so many partial fillings for one sequence, and in each pass changes so many
#: sequences before it keeps the best packing found.
FILLING_STEPS, SEARCH_STEPS = 200, 1_000
#: Passes of the search: up to this waste, fillings with longer pieces come before tighter ones with shorter
#: pieces, which leaves more short pieces for the sequences that are completed last.
EVEN_UP_TO = (0, 4, 8, 10)
#: (partition, length) counts are broadcast up to this number of rows, about 50 MB.
BROADCAST_COUNTS = 1_000_000
PIECE = "doc_id long, piece int, start long, length long, tokens binary, part int, nth long"


def _with_copies(sums: int, x: int, copies: int) -> int:
    """All numbers (bits) that arise from ``sums`` by adding ``x`` up to ``copies`` times."""
    step = 1
    while copies > 0:
        step = min(step, copies)
        sums |= sums << step * x
        copies, step = copies - step, 2 * step
    return sums


def _dominated(used: tuple[int, ...], waste: int, free: list[int], there: int) -> bool:
    """Whether one free length could take the place of some of ``used``, or of none, and fill as much or more.

    What it replaces fits wherever the longer piece would have gone, so no packing needs this filling.
    """
    one = several = 0
    for x in used:
        several |= (several | one) << x
        one |= 1 << x
        if used.count(x) == free[x]:
            there &= ~(1 << x)
    better = _with_copies(several, 1, waste)
    if waste:
        better |= _with_copies((one | 1) << 1, 1, waste - 1)
    return bool(better & there)


def fillings(free: list[int], space: int, most: int, even: int = 0) -> Iterator[tuple[int, tuple[int, ...]]]:
    """Undominated ways to fill ``space`` from ``free[x]`` pieces of each length ``x``: (waste, lengths).

    No filling wastes more than ``most``. Those that waste ``even`` or less come first, longest lengths
    before shorter ones, then the others by their waste. Sums that the lengths cannot add up to are never tried.
    """
    lengths = [x for x in range(space, 0, -1) if free[x]]
    inside, sums = (1 << space + 1) - 1, [1]
    for x in reversed(lengths):
        sums.append(_with_copies(sums[-1], x, min(free[x], space // x)) & inside)
    sums.reverse()  # sums[i]: what lengths[i:] can add up to
    there, steps = sum(1 << x for x in lengths), 0

    def wasting(waste: int) -> Iterator[tuple[int, tuple[int, ...]]]:
        nonlocal steps
        levels = [(0, space - waste, ())] if sums[0] >> space - waste & 1 else []
        while levels and steps < FILLING_STEPS:
            i, rest, used = levels.pop()
            steps += 1
            if not rest:
                if not _dominated(used, waste, free, there):
                    yield waste, used
                continue
            i = max(i, bisect_left(lengths, -rest, key=neg))
            while True:
                x = lengths[i]
                times = [k for k in range(min(free[x], rest // x) + 1) if sums[i + 1] >> rest - k * x & 1]
                i += 1
                if times[-1]:
                    break
            levels += [(i, rest - k * x, used + (x,) * k) for k in times]

    most = min(most, space)
    yield from heapq.merge(*map(wasting, range(min(even, most) + 1)), key=lambda way: [-x for x in way[1]])
    for waste in range(even + 1, most + 1):
        yield from wasting(waste)


def lower_bound(counts: np.ndarray) -> int:
    """No packing can have fewer sequences: total length, and pieces too long to share one."""
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    total, best = int(counts @ lengths), 0
    best = -(-total // capacity)
    for k in range(capacity // 2 + 1):
        alone = int(counts[capacity - k + 1 :].sum())
        half = counts[capacity // 2 + 1 : capacity - k + 1]
        room = int((capacity - lengths[capacity // 2 + 1 : capacity - k + 1]) @ half)
        rest = int(lengths[k : capacity // 2 + 1] @ counts[k : capacity // 2 + 1])
        best = max(best, alone + int(half.sum()) + max(0, -(-(rest - room) // capacity)))
    return best


@dataclass
class _Step:
    """Sequences that share a pattern around the longest piece left, and the other ways to fill them."""

    longest: int
    ways: Iterator[tuple[int, tuple[int, ...]]]
    tried: frozenset[tuple[int, ...]]
    repeats: int = 0
    pattern: tuple[int, ...] = ()
    waste: int = 0


def _search(counts: np.ndarray, most: int, enough: int, even: int) -> tuple[list[tuple[int, tuple[int, ...]]] | None, bool]:
    """Branch and bound for a packing of at most ``most`` sequences; stops at ``enough`` or after ``SEARCH_STEPS``.

    Each step completes a sequence around the longest piece left and repeats the pattern while the lengths
    last. A branch ends once its waste alone rules out a better packing; then the last sequence is taken back
    and filled in another way. Returns the best packing, if any, and whether all others were ruled out.
    """
    capacity = len(counts) - 1
    spare = -int(counts @ np.arange(capacity + 1))  # less what is wasted so far; with most * capacity, what may still be
    left, path, made, best = counts.tolist(), [], 0, None
    longest, tried = capacity, frozenset()
    budget = SEARCH_STEPS

    def place(step: _Step, repeats: int) -> None:
        nonlocal made, spare
        for x in step.pattern:
            left[x] -= repeats
        step.repeats += repeats
        made += repeats
        spare -= repeats * step.waste

    while True:
        while longest and not left[longest]:
            longest, tried = longest - 1, frozenset()
        if not longest:
            best, most = [(x.repeats, x.pattern) for x in path], made - 1
            if made <= enough:
                return best, True
        elif most * capacity + spare >= 0:
            free = left.copy()
            free[longest] -= 1
            path.append(_Step(longest, fillings(free, capacity - longest, most * capacity + spare, even), tried))
        if budget < 0:
            return best, False
        while path:
            step = path[-1]
            if step.repeats:
                place(step, -1)
                budget -= 1
                step.tried |= {step.pattern}
                if step.repeats:
                    break
            slack = most * capacity + spare
            untried = (x for x in step.ways if x[0] <= slack and (step.longest, *x[1]) not in step.tried)
            step.waste, used = next(untried, (0, None))
            if used is not None:
                step.pattern = (step.longest, *used)
                repeats = min(left[x] // step.pattern.count(x) for x in step.pattern)
                place(step, min(repeats, slack // step.waste) if step.waste else repeats)
                break
            path.pop()
        if not path:
            return best, True
        longest, tried = path[-1].longest, path[-1].tried


def plan_sequences(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (repeats, lengths) that place ``counts[x]`` pieces of every length ``x`` in few sequences.

    Searches with each order of fillings in turn, from the best packing so far as the one to beat, until
    it meets the lower bound or no better packing is left.
    """
    enough, best, most = lower_bound(counts), [], int(counts.sum())
    for even in EVEN_UP_TO:
        found, finished = _search(counts, most, enough, even)
        if found:
            best, most = found, sum(repeats for repeats, _ in found) - 1
        if finished or most < enough:
            break
    return best


def pieces_of(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode ``docs`` and cut what is longer than ``capacity``; the first piece takes the remainder.

    ``nth`` numbers the pieces of one length within the partition ``part`` that made them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, TEXT_BYTES):
            tokens, n = encoder(tokenizer).encode(batch.column("text"), end_id)
            pieces = -(-n // capacity)
            doc = np.repeat(np.arange(len(n)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = n - (pieces - 1) * capacity
            length = np.where(piece == 0, first[doc], capacity)
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(doc), np.int64)
            nth[order] = seen[ranked] + np.arange(len(doc)) - np.searchsorted(ranked, ranked)
            seen += np.bincount(length, minlength=capacity + 1)
            cuts = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(length),
                    pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(cuts), pa.py_buffer(tokens.astype("<u4"))]),
                    pa.array(np.full(len(doc), part, np.int32)),
                    pa.array(nth),
                ],
                ["doc_id", "piece", "start", "length", "tokens", "part", "nth"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Place all tokens of ``docs`` (``doc_id``, ``text``) in sequences of at most ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``tokens`` (little-endian 32-bit ids), ``sequence_id`` and ``offset``.
    Sequences have no gaps. A null or empty text is the end token alone. Repeated rows are packed
    as often as they occur; null ids are kept; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    pieces_of(docs, tokenizer, end_id, capacity).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = by_part.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():  # capacity rows at most
        counts[length] = n
    places = _places(plan_sequences(counts), capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy().astype(np.int64)
            rank = batch.column("base").to_numpy() + batch.column("nth").to_numpy()
            at = np.searchsorted(places["key"], length * (1 << 42) + rank, "right") - 1
            nth = rank - (places["key"][at] - length * (1 << 42))
            sequence = places["sequence"][at] + nth // places["times"][at]
            offset = places["offset"][at] + nth % places["times"][at] * length
            kept = [batch.column(x) for x in ("doc_id", "piece", "start", "length", "tokens")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], ["doc_id", "piece", "start", "length", "tokens", "sequence_id", "offset"])

    bases = by_part.select("part", "length", "base")
    if bases.count() <= BROADCAST_COUNTS:
        bases = F.broadcast(bases)
    return pieces.join(bases, ["part", "length"]).mapInArrow(
        place, "doc_id long, piece int, start long, length long, tokens binary, sequence_id long, offset long"
    )


def _places(patterns: list[tuple[int, tuple[int, ...]]], capacity: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, by their rank: runs of ranks that share a pattern."""
    rows, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for repeats, pattern in patterns:
        offset = 0
        for length, times in zip(*np.unique(pattern, return_counts=True), strict=True):
            rows.append((int(length) * (1 << 42) + int(taken[length]), sequence, int(times), offset))
            taken[length] += times * repeats
            offset += int(length * times)
        sequence += repeats
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("key", "sequence", "times", "offset"), table.T.copy(), strict=True))
