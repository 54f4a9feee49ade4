"""Graph operators on DataFrames: connected components and weighted PageRank.

Both iterate joins and aggregations to a fixed point; lineage is cut with
reliable checkpoints in the shared checkpoint folder so that a lost executor
never replays every earlier iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes(node)``, ``edges(src, dst)`` (undirected; edges with a null end are ignored).
    Randomised contraction: in each round every vertex that still has an edge joins the
    one of lowest salted hash among itself and its neighbours, and edges are rewritten
    to those representatives. A constant share of the vertices goes in each round,
    whatever the shape of the graph, so a chain takes as few rounds as a star, and the
    loop ends only when no edge is left. Later rounds work on ever smaller tables; the
    rounds' maps are composed backwards at the end. Returns ``node, component``.
    """
    checkpoint_root(nodes.sparkSession)
    ends = edges.select("src", "dst").where("src <> dst")
    links = ends.union(ends.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    steps: list[DataFrame] = []
    while not links.isEmpty():
        salt = F.lit(len(steps))
        own, best = F.xxhash64("src", salt), F.xxhash64("dst", salt)
        step = (links.groupBy("src").agg(F.min_by("dst", best).alias("near"), F.min(best).alias("hash"))
                .select(F.col("src").alias("node"),
                        F.when(F.col("hash") < own, F.col("near")).otherwise(F.col("src")).alias("head"))
                .checkpoint())
        links = (links.join(step.toDF("src", "a"), "src").join(step.toDF("dst", "b"), "dst")
                 .where("a <> b").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct().checkpoint())
        steps.append(step)
    if not steps:
        return nodes.select("node", F.col("node").alias("component")).distinct()
    heads = steps.pop()
    while steps:
        heads = (steps.pop().join(heads.toDF("head", "top"), "head", "left")
                 .select("node", F.coalesce("top", "head").alias("head")).checkpoint())
    smallest = heads.groupBy("head").agg(F.min("node").alias("component"))
    labels = heads.join(smallest, "head").select("node", "component")
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def weighted_pagerank(tag_sets: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """PageRank of tags on the co-occurrence graph given by ``tag_sets(set_id, tags, mult)``.

    Each distinct set of distinct tags stands for ``mult`` posts rows. The weight
    of two tags is the number of rows whose set holds both; W(b) sums b's weights.
    The walk from b moves to a with probability w(a, b) / W(b); tags without
    neighbours spread their mass evenly. The pair weights are never built: for a
    set S, every tag a in S receives the sum over b in S, b != a, of p(b) / W(b)
    times mult, so each round is two aggregations over (set, tag) incidences.
    Rounds stop when the L1 change falls below ``tol``. Returns ``hashtag, pagerank``.
    """
    spark = tag_sets.sparkSession
    checkpoint_root(spark)
    inc = (tag_sets.where(F.size("tags") >= 2)
           .select("set_id", "mult", F.explode("tags").alias("hashtag")).checkpoint())
    nodes = tag_sets.select(F.explode("tags").alias("hashtag")).distinct()
    deg = inc.groupBy("hashtag").agg(F.sum("mult").alias("m_in"), F.count(F.lit(1)).alias("_sets"))
    # W(b) = sum over sets holding b of mult * (|S| - 1)
    sizes = inc.groupBy("set_id").agg(F.count(F.lit(1)).alias("k"))
    w = (inc.join(sizes, "set_id").groupBy("hashtag")
         .agg(F.sum(F.col("mult") * (F.col("k") - 1)).cast("double").alias("W")))
    p = (nodes.join(w, "hashtag", "left").select("hashtag", F.coalesce("W", F.lit(0.0)).alias("W"))).checkpoint()
    n = p.count()
    if n == 0:
        return spark.createDataFrame([], "hashtag string, pagerank double")
    p = p.withColumn("p", F.lit(1.0 / n)).checkpoint()
    dangling = p.where(F.col("W") == 0).agg(F.coalesce(F.sum("p"), F.lit(0.0))).first()[0]
    while True:
        x = p.select("hashtag", F.when(F.col("W") > 0, F.col("p") / F.col("W")).otherwise(F.lit(0.0)).alias("x"))
        inc_x = inc.join(x, "hashtag")
        per_set = inc_x.groupBy("set_id").agg(F.sum("x").alias("sx"))
        recv = (inc_x.join(per_set, "set_id")
                .groupBy("hashtag").agg(F.sum(F.col("mult") * (F.col("sx") - F.col("x"))).alias("r")))
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = (p.join(recv, "hashtag", "left")
               .select("hashtag", "W", (F.lit(base) + damping * F.coalesce("r", F.lit(0.0))).alias("p"),
                       F.col("p").alias("old"))
               .checkpoint())
        stats = nxt.agg(F.sum(F.abs(F.col("p") - F.col("old"))).alias("d"),
                        F.coalesce(F.sum(F.when(F.col("W") == 0, F.col("p"))), F.lit(0.0)).alias("dang")).first()
        p, dangling = nxt.select("hashtag", "W", "p"), stats["dang"]
        if stats["d"] < tol:
            break
    return p.select("hashtag", F.col("p").alias("pagerank"))
