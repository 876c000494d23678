"""Graph algorithms as iterated DataFrame joins: PageRank and connected components.

Both loops keep the graph in Spark, checkpoint their state into the shared checkpoint folder
every few rounds (so lineage stays short and a lost executor recomputes at most a few rounds)
and bring only scalars (a convergence measure) back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.ranking import top_k_per_group
from cadenza.workspace import checkpoint_root

CHECKPOINT_EVERY = 10


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-5,
    max_iter: int = 300,
    partitions: int | None = None,
) -> DataFrame:
    """Stationary vector of a damped random walk over weighted directed edges.

    ``edges`` has ``src, dst, weight``. With probability ``damping`` the walk follows an
    out-edge proportionally to its weight, otherwise it jumps to a uniform node; nodes without
    out-edges always jump uniformly. Returns ``node, score`` with scores summing to 1.

    Because dangling nodes jump to the same uniform distribution as the teleport, the answer is
    the normalised solution of ``x = (1 - d) / n + d * P^T x`` with the dangling rows of P left
    empty. That iteration needs no global sum per round. The transition list and the score
    vector are hash-partitioned by node alike, so a round shuffles only the inflow sums. Every
    few rounds the state is checkpointed and the largest relative change measured; the
    iteration contracts by ``damping`` per round, so the remaining error is a small multiple of
    that change.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")).persist()
    ends = edges.select(F.col("src").alias("name")).union(edges.select(F.col("dst").alias("name"))).distinct()
    # Every round moves nodes by the thousand, so they travel as numbers; the checkpoint fixes the numbering.
    names = ends.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    nodes = names.select("node").repartition(parts, "node").checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, score double")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    transitions = (
        edges.join(out_weight, "src")
        .join(names.select(F.col("name").alias("src"), "node"), "src")
        .join(names.select(F.col("name").alias("dst"), F.col("node").alias("to")), "dst")
        .select("node", F.col("to").alias("dst"), (F.col("weight") / F.col("out_w")).alias("p"))
        .repartition(parts, "node")
        .checkpoint()
    )
    edges.unpersist()
    x = nodes.select("node", F.lit(1.0 / n).alias("x"))
    last = x
    for i in range(1, max_iter + 1):
        inflow = (
            transitions.join(x, "node")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("p") * F.col("x")).alias("inflow"))
            .repartition(parts, "node")
        )
        x = nodes.join(inflow, "node", "left").select(
            "node",
            (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("x"),
        )
        if i % CHECKPOINT_EVERY == 0 or i == max_iter:
            x = x.checkpoint()
            change = (
                x.join(last.withColumnRenamed("x", "old"), "node")
                .agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x")))
                .first()[0]
            )
            last = x
            if change < rel_tol:
                break
    else:
        raise RuntimeError(f"no stable ranks after {max_iter} rounds")
    total = x.agg(F.sum("x")).first()[0]
    return x.join(names, "node").select(F.col("name").alias("node"), (F.col("x") / F.lit(total)).alias("score"))


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Label every vertex with the least vertex id of its connected component.

    ``edges`` has ``a, b`` (undirected; NULL ends and self-links are ignored), ``vertices`` has
    ``v``. Returns ``v, label``. Each round hangs every vertex below the least vertex it knows
    (first over its larger neighbours, then over its smaller ones), which contracts long paths
    to stars in a number of rounds that grows with the logarithm of their length. It runs until
    a round changes nothing, so no component is ever returned unfinished. Minima are
    pre-aggregated and the joins are plain equi-joins, so adaptive execution can split a hub.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(links)
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outward = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        outward = outward.distinct()
        least = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = inward.union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        before, state = state, _fingerprint(links)
        if state == before:
            break
    roots = links.select(F.col("u").alias("v"), F.col("v").alias("root"))
    return vertices.select("v").distinct().join(roots, "v", "left").select("v", F.coalesce("root", "v").alias("label"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())


# Each basket links its items to so many of its most widespread ones.
HUBS = 4


def shared_basket_components(items: DataFrame, basket: str, item: str, at_least: int, hubs: int = HUBS) -> DataFrame:
    """Connected components of items, two of which are linked when ``at_least`` baskets hold both.

    ``items`` has distinct (basket, item) rows. Returns ``v, label``, the label being the least item of the component.
    Most links join what others have joined already, so only some of them are looked for:

    1. Items are paired with the ``hubs`` most widespread items of their baskets. Pairs that occur often enough are
       links and form first components, usually nearly all there is.
    2. Further links matter only between these components. Baskets within one component have none. Of the baskets that
       such a link shares, one at least is not among the ``at_least - 1`` largest of its item in the smaller component.
       So partners come from that item's other baskets, and the largest are only looked up for them.
    """
    rows = items.select(F.col(basket).alias("basket"), F.col(item).alias("v"))
    spread = rows.groupBy("v").agg(F.count(F.lit(1)).alias("spread"))
    rows = rows.join(spread.where(F.col("spread") >= at_least), "v").persist()
    widest = top_k_per_group(rows, ["basket"], [F.col("spread").desc(), F.col("v")], hubs)
    links = (
        rows.select("basket", F.col("v").alias("a"))
        .join(widest.select("basket", F.col("v").alias("b")), "basket")
        .where(F.col("a") != F.col("b"))
    )
    first = connected_components(_often(links.withColumn("n", F.lit(1)), at_least), spread).checkpoint()

    sizes = first.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    place = first.join(sizes, "label").select("v", F.struct("size", "label").alias("place"))
    placed = rows.select("basket", "v").join(place, "v")
    baskets = placed.groupBy("basket").agg(
        F.count(F.lit(1)).alias("n_items"), F.min("place").alias("least"), F.max("place").alias("top")
    )
    mixed = placed.join(baskets.where(F.col("least") < F.col("top")), "basket").persist()
    by_size = Window.partitionBy("v").orderBy(F.col("n_items").desc(), "basket")
    smaller = mixed.where(F.col("place") < F.col("top")).select(
        "basket", F.col("v").alias("a"), F.col("place").alias("place_a"), F.row_number().over(by_size).alias("nth")
    ).persist()
    partners = mixed.select("basket", F.col("v").alias("b"), F.col("place").alias("place_b"))
    found = (
        smaller.where(F.col("nth") >= at_least)
        .join(partners, "basket")
        .where(F.col("place_a") < F.col("place_b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
        .persist()
    )
    largest = smaller.where(F.col("nth") < at_least).select("basket", "a")
    looked_up = found.select("a", "b").join(largest, "a").join(partners.select("basket", "b"), ["basket", "b"])
    further = _often(found.unionByName(looked_up.select("a", "b", F.lit(1).alias("n"))), at_least)
    label_of = lambda end: first.select(F.col("v").alias(end), F.col("label").alias(f"label_{end}"))
    between = further.join(label_of("a"), "a").join(label_of("b"), "b")
    joined = connected_components(
        between.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")), first.select(F.col("label").alias("v"))
    )
    for kept in (found, smaller, mixed, rows):
        kept.unpersist()
    return first.join(joined.select(F.col("v").alias("label"), F.col("label").alias("root")), "label").select(
        "v", F.col("root").alias("label")
    )


def _often(pairs: DataFrame, at_least: int) -> DataFrame:
    """The pairs ``a, b`` whose ``n`` add up to ``at_least``."""
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least).select("a", "b")
