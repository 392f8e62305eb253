"""Serving scores: each score with its post and its group averages.

Averages are aggregated once per language and per topic and joined back by
equality, instead of a window over the whole group: the aggregate is partial
before its shuffle, and its small result is broadcast by adaptive execution
once its real size is known.  NULL keys therefore never receive an average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from .common import BROADCAST_ROW_LIMIT, stored


def sentiment_pairs(sentiment: DataFrame, master: DataFrame) -> DataFrame:
    """Each sentiment row with every master row of equal tweet_id; a score
    without master row is kept once with NULL post columns.  Repeated ids
    multiply: m scores and n master rows give m x n rows."""
    return sentiment.select(schemas.SENTIMENT_COLUMNS).join(
        master.select(schemas.MASTER_COLUMNS), "tweet_id", "left")


def matched_pairs(sentiment: DataFrame, master: DataFrame) -> DataFrame:
    """Like ``sentiment_pairs`` but only scores that have a master row."""
    return sentiment.select(schemas.SENTIMENT_COLUMNS).join(
        master.select(schemas.MASTER_COLUMNS), "tweet_id", "inner")


def nonzero(pairs: DataFrame) -> DataFrame:
    """Pairs whose score counts in averages: not 0 and not NULL."""
    return pairs.where(F.col("sentiment_score") != 0.0)


def group_sums(pairs: DataFrame, *keys: str) -> DataFrame:
    """What averages over non-zero pairs are made of, per combination of ``keys``."""
    return nonzero(pairs).groupBy(*keys).agg(
        F.sum("sentiment_score").alias("_score"), F.sum("sentiment_magnitude").alias("_magnitude"),
        F.count("sentiment_magnitude").alias("_magnitudes"), F.count(F.lit(1)).alias("_pairs"))


def group_averages(sums: DataFrame, key: str, prefix: str) -> DataFrame:
    """(key, <prefix>_avg_score, <prefix>_avg_magnitude, pairs) from sums of that key or finer ones."""
    return sums.groupBy(key).agg(
        (F.sum("_score") / F.sum("_pairs")).alias(f"{prefix}_avg_score"),
        (F.sum("_magnitude") / F.sum("_magnitudes")).alias(f"{prefix}_avg_magnitude"),
        F.sum("_pairs").alias("pairs"))


def language_averages(sentiment: DataFrame, master: DataFrame) -> DataFrame:
    return group_averages(group_sums(sentiment_pairs(sentiment, master), "tweet_language"), "tweet_language", "lang")


def topic_averages(sentiment: DataFrame, master: DataFrame) -> DataFrame:
    sums = group_sums(sentiment_pairs(sentiment, master), "scrap_search_character")
    return group_averages(sums, "scrap_search_character", "char")


def _bounded_groups(averages: DataFrame, groups: DataFrame, key: str,
                    max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast per-group averages when the groups are provably few.

    The averages have one row per distinct ``key`` of ``groups``; beyond the
    limit the join stays a shuffle join."""
    if groups.select(key).distinct().limit(max_rows).count() < max_rows:
        return F.broadcast(averages)
    return averages


def enrich(sentiment: DataFrame, master: DataFrame) -> DataFrame:
    """The 18-column enriched view: sentiment, post, language and topic averages.

    Scores and posts are joined once for both averages, whose sums are stored."""
    pairs = sentiment_pairs(sentiment, master)
    sums = stored(group_sums(pairs, "tweet_language", "scrap_search_character"), "group-sums")
    lang = _bounded_groups(group_averages(sums, "tweet_language", "lang").drop("pairs"),
                           sums, "tweet_language")
    char = _bounded_groups(group_averages(sums, "scrap_search_character", "char").drop("pairs"),
                           sums, "scrap_search_character")
    out = (pairs.join(lang, "tweet_language", "left")
           .join(char, "scrap_search_character", "left"))
    return out.select(schemas.ENRICHED_COLUMNS)
