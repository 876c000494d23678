"""Removing runs of lines that repeat an earlier part of the corpus, with a suffix array over lines.

Each document is a sequence of line ids. The suffix array is built by prefix doubling: the rank of
every suffix by its first ``2^k`` lines gives, for a suffix and the one ``2^k`` lines further on, its
rank by ``2^(k+1)`` lines. A rank is the place in the array where its interval begins, so suffixes of
equal rank form the interval whose longest common prefix has at least that many lines. Suffixes
that are alone in their interval cannot start a repeated run and drop out, so each round only
handles what still repeats.

A run matters from ``min_words`` words on. Such a run is covered by the shortest runs of that many
words that start or end at each of its lines, none longer than ``min_words`` lines, so the doubling stops
there. Two ranks that overlap give the interval of any run length in between.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.words import hash_strings, slices, split_words
from cadenza.workspace import checkpoint_root, run_folder

LINE = "doc_id long, doc long, i int, line long, ahead int, behind int, ahead_to int, at int, behind_from int"


def line_table(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line that is not blank: ``doc``, its place ``i`` among them and its id ``line``.

    ``ahead`` and ``behind`` are the lines in the shortest run of ``min_words`` words that starts or ends
    there (0 if the document has too few); ``at``, ``ahead_to`` and ``behind_from`` are places in the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lists = pc.split_pattern(pc.fill_null(batch.column("text"), ""), "\n")
            flat = pc.ascii_trim_whitespace(lists.flatten())
            owner = pc.list_parent_indices(lists).to_numpy().astype(np.int64)
            total = np.bincount(owner, minlength=batch.num_rows)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(total) - total, total)
            words = split_words(flat)[1]
            there = words > 0
            flat, owner, at, words = flat.filter(pa.array(there)), owner[there], at[there], words[there]
            n = np.bincount(owner, minlength=batch.num_rows)
            begin = (np.cumsum(n) - n)[owner]
            end = begin + n[owner]
            place = np.arange(len(owner))
            sums = np.concatenate([[0], np.cumsum(words)])
            to = np.searchsorted(sums, sums[:-1] + min_words)
            since = np.searchsorted(sums, sums[1:] - min_words, "right") - 1
            ahead = np.where(to <= end, to - place, 0)
            behind = np.where((sums[1:] >= min_words) & (since >= begin), place + 1 - since, 0)
            last = np.where(ahead > 0, at[np.minimum(place + ahead - 1, len(at) - 1)], 0) if len(at) else at
            first = np.where(behind > 0, at[place + 1 - np.maximum(behind, 1)], 0) if len(at) else at
            ints = [pa.array(x.astype(np.int32)) for x in (ahead, behind, last, at, first)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(owner)),
                    batch.column("doc").take(pa.array(owner)),
                    pa.array((place - begin).astype(np.int32)),
                    pa.array(hash_strings(flat).view(np.int64)),
                    *ints,
                ],
                ["doc_id", "doc", "i", "line", "ahead", "behind", "ahead_to", "at", "behind_from"],
            )

    return docs.select("doc_id", "doc", "text").mapInArrow(run, LINE)


def _ranked(pairs: DataFrame) -> DataFrame:
    """Rank the suffixes in ``pairs`` (``doc``, ``i``, ``hi``, ``lo``) by (hi, lo); without those that are alone.

    Counts per distinct pair are sorted in ranges; a range's base is the sum of those before it.
    """
    keys = pairs.groupBy("hi", "lo").agg(F.count("*").alias("n")).where("n > 1")
    keys = keys.repartitionByRange("hi", "lo").sortWithinPartitions("hi", "lo").withColumn("part", F.spark_partition_id()).checkpoint()
    base, sums = {}, 0
    for part, n in sorted(keys.groupBy("part").agg(F.sum("n")).collect()):  # a row per partition
        base[part], sums = sums, sums + n

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = None
        for batch in batches:
            if batch.num_rows:
                seen = base[batch.column("part")[0].as_py()] if seen is None else seen
                ends = seen + np.cumsum(batch.column("n").to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("hi"), batch.column("lo"), pa.array(ends - batch.column("n").to_numpy())], ["hi", "lo", "rank"]
                )
                seen = int(ends[-1])

    ranks = keys.mapInArrow(number, "hi long, lo long, rank long")
    return pairs.join(ranks, ["hi", "lo"]).select("doc", "i", "rank").checkpoint()


def suffix_ranks(lines: DataFrame, longest: int) -> list[DataFrame]:
    """Ranks of the repeated suffixes by their first 1, 2, 4 ... lines, up to ``longest``."""
    levels = [_ranked(lines.select("doc", "i", F.col("line").alias("hi"), F.lit(0).cast("long").alias("lo")))]
    while 2 << (len(levels) - 1) <= longest and not levels[-1].isEmpty():
        step = 1 << (len(levels) - 1)
        later = levels[-1].select("doc", (F.col("i") - step).alias("i"), F.col("rank").alias("lo"))
        levels.append(_ranked(levels[-1].withColumnRenamed("rank", "hi").join(later, ["doc", "i"])))
    return levels


def repeated_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Runs of lines that also occur earlier: ``doc`` and the text lines ``from`` to ``to`` that hold them."""
    levels = suffix_ranks(lines, min_words)
    ranks = reduce(DataFrame.union, (x.withColumn("k", F.lit(k)) for k, x in enumerate(levels)))
    forward = lines.where("ahead > 0").select("doc_id", "doc", F.col("i").alias("s"), F.col("ahead").alias("n"), F.col("at").alias("from"), F.col("ahead_to").alias("to"))
    back = lines.where("behind > 0").select("doc_id", "doc", (F.col("i") + 1 - F.col("behind")).alias("s"), F.col("behind").alias("n"), F.col("behind_from").alias("from"), F.col("at").alias("to"))
    runs = forward.union(back).distinct().withColumn("k", F.floor(F.log2("n") + 1e-9).cast("int"))
    head = ranks.select("doc", "k", F.col("i").alias("s"), F.col("rank").alias("head"))
    tail = ranks.select("doc", "k", F.col("i").alias("e"), F.col("rank").alias("tail"))
    runs = runs.join(head, ["doc", "k", "s"]).withColumn("e", F.expr("s + n - shiftleft(1, k)")).join(tail, ["doc", "k", "e"])
    runs = runs.withColumn("place", F.struct("doc_id", "doc", "s")).checkpoint()
    intervals = runs.groupBy("n", "head", "tail").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    return runs.join(intervals.drop("times"), ["n", "head", "tail"]).where(~F.col("place").eqNullSafe(F.col("first"))).select("doc", "from", "to")


def _without(text: Column, cuts: Column) -> Column:
    """``text`` without the lines in ``cuts``, which are sorted by ``from`` and may overlap."""
    none = F.array().cast("array<struct<at:int,n:int>>")

    def step(seen: Column, cut: Column) -> Column:
        kept = F.array(F.struct((seen["next"] + 1).alias("at"), (cut["from"] - seen["next"]).alias("n")))
        more = F.when(cut["from"] > seen["next"], F.concat(seen["kept"], kept)).otherwise(seen["kept"])
        return F.struct(F.greatest(seen["next"], cut["to"] + 1).alias("next"), more.alias("kept"))

    def rest(lines: Column) -> Column:
        end = F.array(F.struct(F.size(lines).alias("from"), F.size(lines).alias("to")))
        kept = F.aggregate(F.concat(cuts, end), F.struct(F.lit(0).alias("next"), none.alias("kept")), step, lambda x: x["kept"])
        return F.array_join(F.flatten(F.transform(kept, lambda x: F.slice(lines, x["at"], x["n"]))), "\n")

    # A list of one, so that the lines are split once and not for every piece.
    return F.transform(F.array(F.split(text, "\n", -1)), rest)[0]


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete every run of lines, ``min_words`` words or longer, that the corpus already had before.

    ``docs`` has ``doc_id`` and ``text`` and may have any other columns, which are kept. The corpus is read
    by ascending ``doc_id`` (null first); the first occurrence of a run stays. Lines count as equal without
    the white space around them; blank lines are skipped in runs and go with the lines around
    them. Returns all columns, ``text`` without the deleted lines (empty if all went, null if it was
    null). Rows that repeat both id and text count as one document and get the same text.
    """
    checkpoint_root(docs.sparkSession)
    folder = run_folder(docs.sparkSession, "line_runs")
    known = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("doc"), "text")
    line_table(texts, min_words).write.parquet(folder)
    lines = docs.sparkSession.read.parquet(folder)
    repeated = lines.groupBy("doc", "i").agg(F.count("*").alias("n")).where("n > 1").select("doc").distinct()
    lines = lines.join(repeated, "doc", "left_anti").union(lines.join(repeated, "doc", "left_semi").distinct())
    cuts = repeated_runs(lines, min_words).groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("from", "to"))).alias("cuts"))
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(_without(F.col("row.text"), F.col("cuts")))
    return known.join(cuts, "doc", "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")
