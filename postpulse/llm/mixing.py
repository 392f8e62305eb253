"""Mixing sources to target weights, whole documents at a time.

Documents of a source fall into blocks by a seeded hash.  A source's target, in
words, becomes an exact quota of blocks in permuted order, some taken more than
once, the last one in part.  A splitting tree then divides the quotas among
output shards: at every node the left half draws its blocks from the sources by
a multivariate hypergeometric law, so each shard looks like the whole mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import bounded_broadcast
from .store import materialize, whole_rows

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 200_000
SHARD_BLOCKS = 16
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, number, source_size, target) from (source, source_size).

    Sources in code-point order, NULL last, take the weights in turn and share
    the sum of all sizes.  A target stops at ``most_repeats`` times its
    source; what is left over goes to the others by weight.  That level is the
    largest one reached when sources are capped in order of cap over weight."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    listed = sizes.withColumn("number", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    ).withColumn("cap", F.col("source_size") * most_repeats)
    order = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    everything = Window.partitionBy(F.lit(0))
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - capped) / open_weight
    return (listed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "number", "source_size",
                    F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def split_quotas(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last block positions, per source, that fall to one shard.

    Walks from the root to the shard's leaf.  The draw at a node is seeded by
    the node, so all shards agree on it without meeting."""
    start, stop = np.zeros_like(quotas), quotas.copy()
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        held = stop - start
        wanted = int(held.sum()) * (middle - low) // (high - low)
        rng = np.random.Generator(np.random.PCG64([seed, low, high]))
        left = rng.multivariate_hypergeometric(held, wanted, method="marginals") if held.sum() else held
        if shard < middle:
            stop, high = start + left, middle
        else:
            start, low = start + left, middle
    return start, stop


def _fill(group: pd.DataFrame) -> pd.DataFrame:
    """Documents of a source's last block that fit into its remaining words."""
    group = group.sort_values("key")
    left, taken = group["room"].iloc[0], []
    for words in (group["size"] * group["copies"]).tolist():
        fits = words <= left
        taken.append(fits)
        left -= words * fits
    return group.loc[taken, ["number", "key"]]


def assign(documents: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 5) -> DataFrame:
    """(row, size, source_size, target, shards) for every row of documents.

    ``row`` holds the input columns and ``shards`` an output shard for each
    time the mix takes the document: none, or up to MOST_REPEATS.  Words taken
    from a source miss its target by less than the smallest document left out
    of its last block.  Reruns agree.  Rows that repeat a doc_id and text are
    taken together.  Texts without words have size 0."""
    spark = documents.sparkSession
    rows = whole_rows(documents).select(
        "row", word_count("row.text").alias("size"), F.col("row.source").alias("source"),
        F.xxhash64(F.lit(seed), "row.doc_id", "row.text").alias("key"))
    sized = materialize(rows.groupBy("source", "key", "size").agg(F.count(F.lit(1)).alias("copies")), "mix-sizes")
    sources = materialize(
        source_targets(sized.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size")))
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)).cast("int")),
        "mix-sources")
    known = bounded_broadcast(sources.withColumnRenamed("source", "name"))
    block = F.pmod("key", F.col("blocks")).cast("int").alias("block")

    # Permuted blocks, and how far each one reaches into its source's target.
    placed = sized.join(known, F.col("source").eqNullSafe(F.col("name"))).select("*", block)
    permuted = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    blocks = materialize(
        placed.groupBy("number", "block", "source_size", "target", "blocks")
        .agg(F.sum(F.col("size") * F.col("copies")).alias("words"))
        .withColumn("order", F.row_number().over(permuted) - 1)
        .withColumn("reach", F.sum("words").over(permuted.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("whole", whole.cast("int"))
        .withColumn("room", F.col("target") - F.col("whole") * F.col("source_size") - F.col("reach") + F.col("words"))
        .select("number", "block", "order", "whole", "room", "words",
                (F.col("room") >= F.col("words")).alias("full"),
                ((F.col("room") > 0) & (F.col("room") < F.col("words"))).alias("part"),
                F.count(F.lit(1)).over(Window.partitionBy("number")).alias("held")), "mix-blocks")

    # Every time a block is taken is a position in its source's quota.
    times = F.col("whole") + F.when(F.col("full") | F.col("part"), 1).otherwise(0)
    taken = blocks.where(times > 0).select(
        "number", "block", "part", "whole", F.explode(F.sequence(F.lit(0), times - 1)).alias("time"),
        "order", "held").withColumn("position", F.col("time") * F.col("held") + F.col("order"))
    quotas = blocks.groupBy("number").agg(F.sum(times).alias("quota")).orderBy("number").collect()
    numbers = np.array([q.number for q in quotas], dtype=np.int64)
    quota = np.array([q.quota for q in quotas], dtype=np.int64)
    shards = max(1, -(-int(quota.sum()) // SHARD_BLOCKS))

    def leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"].tolist():
                start, stop = split_quotas(quota, shards, shard, seed)
                yield pd.DataFrame({"number": numbers, "start": start, "stop": stop, "shard": shard})[stop > start]

    dealt = (spark.range(shards).mapInPandas(leaves, "number int, start long, stop long, shard int")
             .select("number", "shard", F.explode(F.sequence("start", F.col("stop") - 1)).alias("position")))
    pick = F.when(F.col("part") & (F.col("time") == F.col("whole")), F.col("shard"))
    plan = materialize(taken.join(dealt, ["number", "position"]).groupBy("number", "block").agg(
        F.sort_array(F.collect_list(F.when(pick.isNull(), F.col("shard")))).alias("shards"),
        F.max(pick).alias("last_shard")), "mix-plan")

    ends = blocks.where("part").select("number", "block", "room")
    chosen = materialize(
        placed.select("number", "block", "key", "size", "copies").join(bounded_broadcast(ends), ["number", "block"])
        .groupBy("number").applyInPandas(_fill, "number int, key long"), "mix-last-blocks")

    out = (rows.join(known, F.col("source").eqNullSafe(F.col("name")))
           .select("row", "size", "source_size", "target", "number", "key", block)
           .join(bounded_broadcast(plan), ["number", "block"], "left")
           .join(bounded_broadcast(chosen.withColumn("chosen", F.lit(True))), ["number", "key"], "left"))
    last = F.when(F.col("chosen") & F.col("last_shard").isNotNull(), F.array("last_shard")).otherwise(
        F.array().cast("array<int>"))
    return out.select("row", "size", "source_size", "target", F.concat(
        F.coalesce("shards", F.array().cast("array<int>")), last).alias("shards"))


def mix(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: input columns only, documents repeated as often as the
    mix takes them, in shuffled order within each output shard."""
    taken = assign(documents, **options).select("row", F.posexplode("shards").alias("time", "shard"))
    return (taken.withColumn("order", F.xxhash64("shard", "time", "row.doc_id", "row.text"))
            .repartition("shard").sortWithinPartitions("shard", "order").select("row.*"))
