"""The scoring queue: unscored posts, ranked by length within language and topic.

Ranking comes before the length filter, so texts at or over the length limit
take the best ranks and are then dropped; they are never scored and keep
those ranks.  The queue is read from the highest rank down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import code_points

# Languages the queue admits (exact, case-sensitive codes).
QUEUE_LANGUAGES = ("en", "es", "fr", "pt", "ja")
POSTS_PER_GROUP = 100
MAX_TEXT_LENGTH = 400
SCORING_BUDGET = 150

GROUP = ["tweet_language", "scrap_search_character"]


def queue_order() -> list:
    """Highest rank first, then language and topic."""
    return [F.col("part_rank").desc(), F.col("tweet_language").asc_nulls_last(),
            F.col("scrap_search_character").asc_nulls_last()]


def unscored_rows(master: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Distinct master rows whose tweet_id equals no sentiment tweet_id.

    A NULL id equals nothing and stays; a zero score counts as scored, and
    scoring one copy of an id removes all its copies.  Distinct comes first so
    that repeated copies collapse before any shuffle by id."""
    scored = sentiment.select("tweet_id")
    return master.select(schemas.MASTER_COLUMNS).distinct().join(scored, "tweet_id", "left_anti")


def rank_by_length(rows: DataFrame, k: int) -> DataFrame:
    """Number rows 1, 2, ... within language and topic, longest first, and keep
    ranks up to ``k``.  Filtering on the bare rank lets Spark cut each group to
    k rows before and after the shuffle."""
    w = Window.partitionBy(*GROUP).orderBy(
        F.col("tweet_length").desc_nulls_last(), F.col("tweet_id").asc_nulls_last(),
        F.col("tweet_text").asc_nulls_last())
    return (rows.withColumn("part_rank", F.row_number().over(w))
            .where(F.col("part_rank") <= k)
            .withColumn("part_rank", F.col("part_rank").cast("long")))


def without_blocked_groups(rows: DataFrame) -> DataFrame:
    """Unscored rows without the groups that never yield one.

    A text over the length limit leaves the queue only if its id is scored by
    another, shorter text.  A group whose ranks are filled by texts that have no
    such id stays blocked whatever is scored."""
    short = rows.where(F.col("tweet_length") < MAX_TEXT_LENGTH).select("tweet_id")
    lasting = rows.where(F.col("tweet_length") >= MAX_TEXT_LENGTH).join(short, "tweet_id", "left_anti")
    blocked = lasting.groupBy(*GROUP).count().where(F.col("count") >= POSTS_PER_GROUP).alias("b")
    same_group = [F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}")) for c in GROUP]
    return rows.alias("r").join(F.broadcast(blocked), same_group, "left_anti")


def pending_queue(master: DataFrame, sentiment: DataFrame, k: int = POSTS_PER_GROUP,
                  languages=QUEUE_LANGUAGES, max_len: int = MAX_TEXT_LENGTH,
                  ordered: bool = True) -> DataFrame:
    """(tweet_id, tweet_text, tweet_language, scrap_search_character,
    tweet_length, part_rank) of the posts to score next."""
    rows = unscored_rows(master, sentiment).select(
        "tweet_id", "tweet_text", "tweet_language", "scrap_search_character",
        code_points("tweet_text").alias("tweet_length"))
    ranked = rank_by_length(rows, k)
    queue = ranked.where(F.col("tweet_language").isin(list(languages))
                         & (F.col("tweet_length") < max_len))
    return queue.orderBy(*queue_order()) if ordered else queue


def backlog(master: DataFrame, sentiment: DataFrame, languages=QUEUE_LANGUAGES,
            max_len: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Distinct (tweet_id, tweet_text, tweet_language) of all unscored posts that
    the queue would admit at some rank."""
    admitted = master.where(F.col("tweet_language").isin(list(languages)) & (code_points("tweet_text") < max_len))
    return admitted.select("tweet_id", "tweet_text", "tweet_language").distinct().join(
        sentiment.select("tweet_id"), "tweet_id", "left_anti")


def take_budget(queue: DataFrame, budget: int = SCORING_BUDGET) -> DataFrame:
    """The first ``budget`` rows of the queue in queue order."""
    return queue.orderBy(*queue_order()).limit(budget)
