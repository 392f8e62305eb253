"""Approximate counts and samples with bounded error.

Distinct counts use mergeable HyperLogLog sketches, quantiles Spark's
Greenwald-Khanna summaries; both are partial aggregates, so their shuffle
carries one small sketch per group and map task, whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import list_text_elements, tags_of
from .enrich import matched_pairs

# HyperLogLog with 2^14 registers: about 0.8% relative standard error.
HLL_LG_K = 14
# 2^16 registers: about 0.4% relative standard error, for a 2% bound.
HLL_LG_K_FINE = 16
# Greenwald-Khanna accuracy: rank error at most pairs / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_posts(raw: DataFrame, lg_k: int = HLL_LG_K_FINE) -> DataFrame:
    """Estimated distinct ids per ingest date, and for the whole table (date NULL).

    The total merges the daily sketches instead of scanning raw again."""
    daily = raw.groupBy("_data_ingest_date").agg(
        F.hll_sketch_agg(F.col("id"), lg_k).alias("_sketch"), F.count(F.lit(1)).alias("rows"))
    per_date = daily.select("_data_ingest_date",
                            F.hll_sketch_estimate("_sketch").cast("double").alias("approx_posts"), "rows")
    total = daily.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_sketch", True)).cast("double"),
                   F.lit(0.0)).alias("approx_posts"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows")).select(
        F.lit(None).cast("date").alias("_data_ingest_date"), "approx_posts", "rows")
    return per_date.unionByName(total)


def user_sketches_per_topic_month(raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """(character, month, sketch, rows): one mergeable HLL sketch of authors each."""
    month = F.trunc("_data_ingest_date", "month")
    return raw.groupBy("character", month.alias("month")).agg(
        F.hll_sketch_agg(F.col("user_id"), lg_k).alias("sketch"),
        F.count(F.lit(1)).alias("rows"))


def approx_distinct_users_per_topic(raw: DataFrame) -> DataFrame:
    """Estimated distinct authors per topic and ingest month."""
    s = user_sketches_per_topic_month(raw)
    return s.select("character", "month", F.hll_sketch_estimate("sketch").cast("double").alias("approx_users"),
                    "rows")


def combine_user_sketches(sketches: DataFrame) -> DataFrame:
    """Whole-period estimate per topic from the monthly sketches."""
    return sketches.groupBy("character").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("approx_users"))


def approx_score_quantiles_per_topic(sentiment: DataFrame, master: DataFrame) -> DataFrame:
    """10th, 50th and 90th percentile of score per topic, zeros included."""
    pairs = matched_pairs(sentiment, master).where(
        F.col("sentiment_score").isNotNull() & F.col("scrap_search_character").isNotNull())
    g = pairs.groupBy("scrap_search_character").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile_approx("sentiment_score", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
    return g.select("scrap_search_character", "pairs", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def approx_top_hashtags(raw: DataFrame, support: float = 0.01) -> DataFrame:
    """Tags carried by at least ``support`` of the posts that carry any tag.

    Per-tag post counts are exact: they are a two-stage partial aggregate,
    which on Spark costs no more than a sketch and has no error at all.
    """
    tags = (raw.where(F.col("id").isNotNull())
            .select("id", F.explode(tags_of(list_text_elements("hashtags"))).alias("tag")).distinct())
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).cast("double").alias("est_posts"))
    tagged = tags.agg(F.count_distinct("id").alias("n")).first()["n"]
    return counts.where(F.col("est_posts") >= F.lit(support * tagged))


def sample_posts_per_topic(master: DataFrame, n: int = 50, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of up to ``n`` distinct ids per topic.

    Each candidate gets a pseudo-random key from a hash of (seed, id) and the
    n smallest keys win, so the sample ignores text, length and language,
    repeats for the same seed, and is cut to n rows per topic on both sides
    of the shuffle."""
    cand = (master.where(F.col("scrap_search_character").isNotNull() & F.col("tweet_id").isNotNull())
            .select("scrap_search_character", "tweet_id").distinct())
    key = F.xxhash64(F.lit(seed), F.col("tweet_id"))
    w = Window.partitionBy("scrap_search_character").orderBy(key, F.col("tweet_id"))
    return (cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
            .select("scrap_search_character", "tweet_id"))
