"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_work_dir


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_work_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of an edge table (a, b): label is the
    smallest node of the component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Edges stay
    linear in number and components end as stars around their minimum after
    a number of rounds that grows with the logarithm of their length.  Each
    round's edges are stored in the shared folder."""
    links = _stored(edges.where(F.col("a") != F.col("b"))
                    .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"),
                        F.expr("bit_xor(xxhash64(b, a, 1))")).first()
        if now == state or now[0] == 0:
            break
        state = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("m"))
        large = (both.where(F.col("b") > F.col("a")).join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        links = _stored(small.where(F.col("a") != F.col("b")).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
