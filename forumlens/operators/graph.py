"""Iterative graph operators on edge DataFrames: connected components and PageRank.

Both iterate DataFrame joins and aggregations. Every few rounds the working
set is checkpointed to the session's checkpoint directory (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``), which cuts the lineage so that plans stay
small and a lost executor only recomputes from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.sources.shared import ensure_checkpoint_dir, kept

CHECKPOINT_EVERY = 3


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df


def _edge_signature(e: DataFrame) -> tuple:
    """Order-independent fingerprint of an edge set: size and two independent hash sums."""
    row = e.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
        F.sum(F.hash("u", "v").cast("bigint")),
    ).first()
    return tuple(row)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """Label every vertex with the smallest vertex id of its undirected component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014),
    which converge in O(log^2 n) rounds whatever the chain lengths, with work
    linear in the edges per round. Returns (vertex, component).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    e = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    e = e.checkpoint(eager=True)
    signature = _edge_signature(e)
    for round_no in range(1, max_rounds + 1):
        # Large star: connect every strictly larger neighbour of u to u's smallest neighbour-or-self.
        m = e.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("_mv", "u").alias("m"))
        large = (
            e.join(m, "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        # Self loops keep each vertex present with its own minimum.
        large = large.unionByName(m.select("u", F.col("m").alias("v"))).distinct()
        # Small star: connect u and its smaller-or-equal neighbours to the smallest of them.
        directed = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        m2 = directed.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("_mv", "u").alias("m"))
        small = directed.join(m2, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            m2.select("u", F.col("m").alias("v"))
        )
        # Each round reads the previous edge set several times, so the new set is
        # checkpointed every round to keep plans from compounding.
        e = small.unionByName(small.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
        e = e.checkpoint(eager=True)
        new_signature = _edge_signature(e)
        if new_signature == signature:
            break
        signature = new_signature
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return e.groupBy(F.col("u").alias("vertex")).agg(F.min("v").alias("_mv")).select(
        "vertex", F.least("_mv", "vertex").alias("component")
    )


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
             tol: float = 1e-7, max_rounds: int = 500) -> DataFrame:
    """PageRank over distinct directed edges with dangling mass spread over all nodes.

    Ranks start at 1/N; each round a node passes ``damping`` of its rank evenly
    along its out-edges, dangling nodes spread theirs over every node, and each
    node receives (1 - damping)/N. Iterates until no rank changes by more than
    ``tol`` relative to itself, which bounds the distance to the fixed point by
    about ``tol * damping / (1 - damping)``. Returns (node, rank).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("d")).distinct()
    out_deg = e.groupBy("s").agg(F.count(F.lit(1)).alias("deg"))
    weighted = e.join(out_deg, "s").select("s", "d", (F.lit(1.0) / F.col("deg")).alias("w")).checkpoint(eager=True)
    nodes = (
        e.select(F.col("s").alias("node")).unionByName(e.select(F.col("d").alias("node"))).distinct()
        .join(out_deg.select(F.col("s").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.col("has_out").isNotNull().alias("has_out"))
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks, cached = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")), None
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for round_no in range(1, max_rounds + 1):
        contrib = (
            ranks.join(weighted, ranks["node"] == weighted["s"])
            .groupBy("d")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new_ranks = ranks.join(contrib, ranks["node"] == contrib["d"], "left").select(
            "node", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        new_ranks = _cut(new_ranks, round_no).persist()
        stats = new_ranks.agg(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("change"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        if cached is not None:
            cached.unpersist()
        ranks, cached = new_ranks.drop("_old"), new_ranks
        dangling = stats["dangling"]
        if stats["change"] < tol:
            break
    else:
        cached.unpersist()
        raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    result = kept(ranks.select("node", "rank"), "ranks")
    cached.unpersist()
    return result
