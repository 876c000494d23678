"""Testing recommendations on plays they have not seen: a learned model against plain popularity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.ranking import asc, desc, top_k_per_group
from cadenza.plans.models import fit_recommender
from cadenza.plans.play_analyses import most_played_unheard
from cadenza.plans.session_analyses import load_titles
from cadenza.plans.session_patterns import transition_counts
from cadenza.workspace import run_folder

HIDDEN_DAYS = 30
CHOICES = 10
#: Candidates that the learned model scores: so many popular titles, and so many that often follow each title played.
POPULAR_CANDIDATES = 50
FOLLOWERS = 20
# A task holds so many title vectors and works out so many scores at once.
TITLES_AT_ONCE, SCORES_AT_ONCE = 65_536, 262_144


def best_candidates(listeners: DataFrame, item_vectors: DataFrame, k: int) -> DataFrame:
    """For each listener the ``k`` unheard candidates of highest score, and all that tie with the last of them.

    ``listeners`` has ``u``, the vector ``p`` and two arrays of title numbers: ``had``, and ``near`` with the
    candidates, heard ones and repeats included. ``item_vectors`` has ``id, features``. Returns ``u, i, score``.
    Only numbers move between tasks; each task reads the title vectors in parts, whatever their number.
    """
    spark = listeners.sparkSession
    folder = run_folder(spark, "title_vectors")
    item_vectors.select(F.col("id").alias("i"), "features").orderBy("i").write.parquet(folder)  # files in order of their names

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        files = sorted(x.path for x in store.get_file_info(fs.FileSelector(path)) if x.path.endswith(".parquet"))
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue

            def keys(name: str, batch: pa.RecordBatch = batch, n: int = n) -> np.ndarray:
                lists = batch.column(name)
                owners = np.repeat(np.arange(n), lists.value_lengths().to_numpy())
                return np.unique(lists.flatten().to_numpy().astype(np.int64) * n + owners)

            new = np.setdiff1d(keys("near"), keys("had"), assume_unique=True)  # by title, then listener
            item, owner = np.divmod(new, n)
            vectors = batch.column("p").flatten().to_numpy().reshape(n, -1).astype(float)
            score = np.full(len(new), np.nan)
            for some in (x for file in files for x in pq.ParquetFile(store.open_input_file(file)).iter_batches(TITLES_AT_ONCE)):
                ids = some.column("i").to_numpy()
                features = some.column("features").flatten().to_numpy().reshape(len(ids), -1)
                start, end = np.searchsorted(item, [ids[0], ids[-1] + 1])
                for at in range(start, end, SCORES_AT_ONCE):
                    part = slice(at, min(end, at + SCORES_AT_ONCE))
                    score[part] = np.einsum("ij,ij->i", vectors[owner[part]], features[np.searchsorted(ids, item[part])])
            order = np.lexsort((-score, owner))
            item, owner, score = item[order], owner[order], score[order]
            first, end = np.searchsorted(owner, owner), np.searchsorted(owner, owner, "right")
            kept = score >= score[np.minimum(first + k, end) - 1]
            found = [batch.column("u").take(pa.array(owner[kept])), pa.array(item[kept].astype(np.int32)), pa.array(score[kept])]
            yield pa.RecordBatch.from_arrays(found, ["u", "i", "score"])

    return listeners.select("u", "p", "had", "near").mapInArrow(best, "u int, i int, score double")


def learned_unheard(plays: DataFrame, counts: DataFrame, popular: DataFrame, listeners: DataFrame, k: int) -> DataFrame:
    """For each listener the ``k`` unheard candidates that implicit-feedback factors score highest.

    Candidates are ``popular`` titles and those that often come right after a title the listener played, so
    the work per listener depends on what they played, not on the number of titles there are.
    """
    model, users, items = fit_recommender(counts)
    moves = top_k_per_group(transition_counts(plays), ["from_track"], [desc("transitions"), asc("to_track")], FOLLOWERS)
    source, target = (items.select(F.col("track_name").alias(f"{x}_track"), F.col("i").alias(x)) for x in ("from", "to"))
    followers = moves.join(source, "from_track").join(target, "to_track").groupBy(F.col("from").alias("i")).agg(F.collect_list("to").alias("near"))
    mine = counts.join(listeners, "user_id", "left_semi").join(users, "user_id").join(items, "track_name").select("u", "i")
    liked = popular.join(users, "user_id").join(items, "track_name").groupBy("u").agg(F.collect_list("i").alias("near"))
    heard = mine.join(followers, "i", "left").select("u", "i", "near").unionByName(liked, allowMissingColumns=True)
    lists = heard.groupBy("u").agg(F.collect_list("i").alias("had"), F.flatten(F.collect_list("near")).alias("near"))
    taste = model.userFactors.select(F.col("id").alias("u"), F.col("features").alias("p"))
    scored = best_candidates(lists.join(taste, "u"), model.itemFactors, k).join(users, "u").join(items, "i")
    return top_k_per_group(scored, ["user_id"], [desc("score"), asc("track_name")], k).select("user_id", F.col("rank").cast("int"), "track_name")


def hit_rates(recommendations: DataFrame, listeners: DataFrame) -> DataFrame:
    """Per model the number of tested ``listeners`` and the share of them with at least one hit."""
    tested = listeners.count()
    lucky = F.count_distinct(F.when(F.col("hit"), F.col("user_id")))
    return recommendations.groupBy("model").agg(F.lit(tested).alias("listeners"), (lucky / tested).alias("hit_rate"))


def backtest(plays: DataFrame, output: str) -> DataFrame:
    """Hide the last 30 days of ``plays`` and recommend ten titles to everyone who plays before and after the cut.

    Writes ``<output>/recommendations``, which is returned, and ``<output>/hit_rates``, the comparison.
    """
    spark = plays.sparkSession
    known = plays.where(F.col("user_id").isNotNull() & F.col("track_name").isNotNull() & F.col("play_time").isNotNull())

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{output}/{name}")
        return spark.read.parquet(f"{output}/{name}")

    # Every table below is used several times, and play times take long to parse.
    known = stored(known.select("user_id", "play_time", "track_name"), "plays")
    end = known.agg(F.max(F.unix_micros("play_time"))).first()[0] or 0
    hidden = F.unix_micros("play_time") >= end - HIDDEN_DAYS * 86_400_000_000
    past, future = known.where(~hidden), stored(known.where(hidden).select("user_id", "track_name").distinct(), "hidden")
    counts = stored(past.groupBy("user_id", "track_name").agg(F.count(F.lit(1)).alias("plays")), "counts")
    listeners = stored(counts.select("user_id").distinct().join(future, "user_id", "left_semi"), "listeners")
    titles = counts.groupBy("track_name").agg(F.sum("plays").alias("plays"))
    popular = stored(most_played_unheard(titles, counts.select("user_id", "track_name"), listeners, POPULAR_CANDIDATES), "popular")
    models = {"popular": popular.where(F.col("rank") <= CHOICES).select("user_id", "rank", "track_name")}
    if not counts.isEmpty():
        models["learned"] = learned_unheard(past, counts, popular, listeners, CHOICES)
    hits = future.withColumn("hit", F.lit(True))
    for name, found in models.items():
        judged = found.join(hits, ["user_id", "track_name"], "left").withColumn("hit", F.coalesce("hit", F.lit(False)))
        judged.select(F.lit(name).alias("model"), "user_id", "rank", "track_name", "hit").write.mode("append").parquet(f"{output}/recommendations")
    recommendations = spark.read.parquet(f"{output}/recommendations")
    hit_rates(recommendations, listeners).write.parquet(f"{output}/hit_rates")
    return recommendations


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Ten titles per tested listener from each model, and whether the listener went on to play them."""
    return backtest(load_titles(spark, folder), run_folder(spark, "backtest"))
