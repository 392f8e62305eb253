"""Rows in random order, dealt to output shards of equal row counts.

Two passes, as for data that no memory holds: rows are scattered into buckets
that fit in memory, then each bucket is shuffled on its own and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import bounded_broadcast
from .store import materialize, whole_rows

# Text bytes of an average bucket; a task holds a few times as much.
BUCKET_BYTES = 16 * 1024 * 1024


def shuffle_into_shards(documents: DataFrame, shards: int = 8, bucket_bytes: int = BUCKET_BYTES,
                        seed: int = 11) -> DataFrame:
    """(row, shard, slot): every row of the input once, as the struct ``row``.

    Row counts of shards differ by one at most.  Slots of a shard count from 0
    without gaps, in shuffled order.  Rows are scattered by a seeded hash of
    their place in the input, not of their contents, so repeated rows and hot
    keys spread evenly.  ``text`` may be NULL; an empty table gives no rows."""
    total = documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    scattered = whole_rows(documents).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(buckets)).cast("int"))
    shuffled = materialize(
        scattered.groupBy("bucket").agg(F.collect_list("row").alias("rows"))
        .select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "row")), "shuffled-buckets")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shuffled.groupBy("bucket").agg(F.count(F.lit(1)).alias("held"))
              .select("bucket", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start")))
    place = F.col("start") + F.col("place")
    return shuffled.join(bounded_broadcast(starts), "bucket").select(
        "row", F.pmod(place, F.lit(shards)).cast("int").alias("shard"),
        F.floor(place / shards).cast("long").alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int = 8, **options) -> None:
    """Write a Parquet folder per shard, rows of each file in slot order."""
    placed = shuffle_into_shards(documents, shards, **options)
    (placed.select("row.*", F.col("shard").alias("output_shard"), F.col("slot").alias("output_slot"))
     .repartitionByRange("output_shard", "output_slot").sortWithinPartitions("output_shard", "output_slot")
     .write.partitionBy("output_shard").parquet(path))
