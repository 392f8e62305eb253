"""The reply graph of archived posts: communities and influence.

Both algorithms iterate joins of an edge table with a node table.  Each
round's node table is checkpointed to the shared checkpoint folder, so the
plan of a round never grows with the number of rounds and a lost executor
costs one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.convert import INTEGER_TEXT
from .components import component_labels

DAMPING = 0.85


def reply_pairs(archive: DataFrame) -> DataFrame:
    """(id, src, dst): a post by ``src`` replying to account ``dst``, for every
    reply_to element whose id reads as an integer; self-replies dropped."""
    replied = archive.select("id", F.col("user_id").alias("src"), F.explode("reply_to").alias("_r"))
    dst = F.when(F.col("_r.id").rlike(INTEGER_TEXT), F.col("_r.id").try_cast("long"))
    pairs = replied.select("id", "src", dst.alias("dst"))
    return pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))


def connected_components(archive: DataFrame) -> DataFrame:
    """(user_id, component_id, component_size): component_id is the smallest
    account id in the account's component, however long its chains are."""
    labels = component_labels(reply_pairs(archive).select(F.col("src").alias("a"), F.col("dst").alias("b")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("user_id"), F.col("label").alias("component_id"), "component_size")


def weighted_reply_edges(archive: DataFrame) -> DataFrame:
    """(src, dst, weight): distinct archive ids giving each directed link."""
    return reply_pairs(archive).distinct().groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def pagerank(archive: DataFrame, damping: float = DAMPING, tol: float = 1e-10,
             max_rounds: int = 500) -> DataFrame:
    """(user_id, rank, in_weight): PageRank of the weighted reply graph.

    Rank flows along links in proportion to their weight; accounts without
    outgoing links spread their rank evenly over all accounts.  Iterates
    until the ranks move less than ``tol`` in total (L1).  Joins are merges, as
    tables of accounts broadcast every round would add up on the driver."""
    edges = weighted_reply_edges(archive)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = edges.join(out_w.hint("merge"), "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("share"))
    links = links.checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    in_weight = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_weight"))
    nodes = (nodes.join(in_weight.hint("merge"), "node", "left")
             .join(out_w.select(F.col("src").alias("node"), "_out").hint("merge"), "node", "left")
             .select("node", F.coalesce("in_weight", F.lit(0)).cast("long").alias("in_weight"),
                     F.col("_out").isNull().alias("dangling"))).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("user_id"), F.lit(0.0).alias("rank"), "in_weight")
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        flow = (links.join(ranks.select(F.col("node").alias("src"), "rank").hint("merge"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("share")).alias("_in")))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (ranks.select("node", "dangling", F.col("rank").alias("_old")).join(flow.hint("merge"), "node", "left")
               .select("node", "dangling", "_old",
                       (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"))).checkpoint()
        # One pass gives the change and the next round's dangling mass.
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling")).first()
        delta, dangling_mass = stats["delta"], stats["dangling"] or 0.0
        ranks = new.drop("_old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still move by {delta} after {max_rounds} rounds")
    return ranks.join(nodes.select("node", "in_weight").hint("merge"), "node").select(
        F.col("node").alias("user_id"), "rank", "in_weight")
