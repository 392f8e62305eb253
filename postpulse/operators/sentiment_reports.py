"""Reports on master posts and stored sentiment scores.

Most reports start from the pairs of a sentiment row and every master row of
equal tweet_id, as the enriched view does: a post mastered under two topics
counts in both.  Averages leave out zero scores, which mark texts the scorer
found neutral or could not score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import code_points, tags_of, word_tokens, trim_white_space
from .common import bounded_broadcast, text_key
from .enrich import matched_pairs, nonzero, sentiment_pairs
from .pending import QUEUE_LANGUAGES, MAX_TEXT_LENGTH, POSTS_PER_GROUP, rank_by_length, unscored_rows
from .scoring import lexicon_scores


def _nonzero_avg(c: str) -> Column:
    return F.avg(F.when(F.col("sentiment_score") != 0.0, F.col(c)))


def _top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int")))


# --- master ------------------------------------------------------------------------

def master_id_multiplicity(master: DataFrame) -> DataFrame:
    """Ids held by several master rows and what makes the copies differ."""
    distinct_rows = (master.where(F.col("tweet_id").isNotNull())
                     .groupBy(*schemas.MASTER_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    g = distinct_rows.groupBy("tweet_id").agg(
        F.sum("_n").cast("long").alias("master_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.array_sort(F.collect_set("scrap_search_character")).alias("topics"),
        F.count_distinct(F.struct("tweet_likes", "tweet_replies", "tweet_retweets")).alias("counter_variants"),
        F.count_distinct("_data_master_date").alias("batches"))
    return g.where(F.col("master_rows") >= 2).select(
        "tweet_id", "master_rows", "topics", "counter_variants", "batches",
        (F.col("master_rows") - F.col("_distinct")).alias("identical_rows"))


def top_liked_posts_per_topic(master: DataFrame, k: int = 10) -> DataFrame:
    """The k most liked posts of each topic."""
    likes = (master.where(F.col("scrap_search_character").isNotNull() & F.col("tweet_id").isNotNull())
             .groupBy("scrap_search_character", "tweet_id").agg(F.max("tweet_likes").alias("likes"))
             .where(F.col("likes").isNotNull()))
    top = _top_per_group(likes, ["scrap_search_character"],
                         [F.col("likes").desc(), F.col("tweet_id").asc()], k)
    return top.select("scrap_search_character", "rank", "tweet_id", "likes")


def language_mix_per_topic(master: DataFrame) -> DataFrame:
    """Share of each language among a topic's distinct posts."""
    d = (master.where(F.col("tweet_id").isNotNull())
         .select("scrap_search_character", "tweet_language", "tweet_id").distinct())
    per_lang = d.groupBy("scrap_search_character", "tweet_language").agg(F.count(F.lit(1)).alias("posts"))
    per_topic = d.groupBy(F.col("scrap_search_character").alias("_topic")).agg(
        F.count_distinct("tweet_id").alias("_topic_posts"))
    joined = per_lang.join(per_topic, per_lang["scrap_search_character"].eqNullSafe(per_topic["_topic"]))
    return joined.select("scrap_search_character", "tweet_language", "posts",
                         (F.col("posts") / F.col("_topic_posts")).alias("share"))


def duplicate_text_groups(master: DataFrame, min_posts: int = 3) -> DataFrame:
    """Cleaned texts posted under at least ``min_posts`` different ids."""
    rows = master.where(F.col("tweet_id").isNotNull() & (F.length("tweet_text") > 0))
    g = rows.groupBy("tweet_text").agg(
        F.count_distinct("tweet_id").alias("posts"),
        F.array_sort(F.collect_set("scrap_search_character")).alias("topics"),
        F.min("tweet_time").alias("first_time"), F.max("tweet_time").alias("last_time"))
    return g.where(F.col("posts") >= min_posts)


def text_length_distribution(master: DataFrame, width: int = 50, top: int = 1000,
                             limit: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Distinct posts per language and length bucket; the last bucket holds
    every length from ``top`` up."""
    d = master.where(F.col("tweet_text").isNotNull()).select("tweet_id", "tweet_text", "tweet_language").distinct()
    bucket = F.least(F.floor(code_points("tweet_text") / width) * width, F.lit(top)).cast("int")
    g = d.select("tweet_language", bucket.alias("bucket")).groupBy("tweet_language", "bucket").agg(
        F.count(F.lit(1)).alias("posts"))
    return g.withColumn("at_or_over_limit", F.col("bucket") >= limit)


def scoring_backlog_by_group(master: DataFrame, sentiment: DataFrame, k: int = POSTS_PER_GROUP,
                             languages=QUEUE_LANGUAGES, max_len: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Unscored backlog per language and topic, and the groups whose top ranks
    are held by texts too long to ever be scored."""
    group = ["tweet_language", "scrap_search_character"]
    rows = unscored_rows(master, sentiment).select(
        "tweet_id", "tweet_text", *group, code_points("tweet_text").alias("tweet_length"))
    stats = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("unscored_rows"),
        F.count_distinct("tweet_id").alias("unscored_ids"),
        F.count_if(F.col("tweet_length") >= max_len).alias("long_rows"))
    queue = (rank_by_length(rows, k)
             .where(F.col("tweet_language").isin(list(languages)) & (F.col("tweet_length") < max_len))
             .groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(F.count(F.lit(1)).alias("_q")))
    cond = [stats[c].eqNullSafe(queue[f"_{c}"]) for c in group]
    return stats.join(queue, cond, "left").select(
        *group, "unscored_rows", "unscored_ids", "long_rows",
        (F.col("long_rows") >= k).alias("blocked"),
        F.coalesce(F.col("_q"), F.lit(0)).cast("long").alias("queue_rows"))


# --- stored scores -----------------------------------------------------------------------

def orphan_sentiment(sentiment: DataFrame, master: DataFrame, raw: DataFrame) -> DataFrame:
    """Scores of posts missing from master, and whether raw holds the post."""
    orphans = sentiment.select(schemas.SENTIMENT_COLUMNS).join(
        master.select("tweet_id"), "tweet_id", "left_anti")
    raw_ids = raw.where(F.col("id").isNotNull()).select(F.col("id").alias("_raw_id")).distinct()
    joined = orphans.join(raw_ids, orphans["tweet_id"] == raw_ids["_raw_id"], "left")
    return joined.select(*schemas.SENTIMENT_COLUMNS, F.col("_raw_id").isNotNull().alias("in_raw"))


def sentiment_rescore_drift(sentiment: DataFrame) -> DataFrame:
    """How far the scores of posts scored more than once differ."""
    g = sentiment.where(F.col("tweet_id").isNotNull()).groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("scores"),
        F.min("_data_sentiment_date").alias("first_date"), F.max("_data_sentiment_date").alias("last_date"),
        F.min("sentiment_score").alias("min_score"), F.max("sentiment_score").alias("max_score"),
        (F.max((F.col("sentiment_score") > 0).cast("int")) == 1).alias("_pos"),
        (F.max((F.col("sentiment_score") < 0).cast("int")) == 1).alias("_neg"))
    return g.where(F.col("scores") >= 2).select(
        "tweet_id", "scores", "first_date", "last_date", "min_score", "max_score",
        (F.col("max_score") - F.col("min_score")).alias("score_range"),
        (F.coalesce(F.col("_pos"), F.lit(False)) & F.coalesce(F.col("_neg"), F.lit(False))).alias("sign_changed"))


def scoring_coverage_by_day(master: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Share of each master date's posts that have been scored, per language."""
    first = (sentiment.where(F.col("tweet_id").isNotNull()).groupBy("tweet_id")
             .agg(F.min("_data_sentiment_date").alias("_first_scored")))
    posts = (master.where(F.col("tweet_id").isNotNull())
             .select("tweet_id", "_data_master_date", "tweet_language").distinct())
    g = posts.join(first, "tweet_id", "left").groupBy("_data_master_date", "tweet_language").agg(
        F.count(F.lit(1)).alias("posts"), F.count("_first_scored").alias("scored"),
        F.min("_first_scored").alias("first_scored"))
    return g.select("_data_master_date", "tweet_language", "posts", "scored",
                    (F.col("scored") / F.col("posts")).alias("coverage"), "first_scored")


def current_scores_from_dates(per_date: DataFrame) -> DataFrame:
    """Fold per-(tweet_id, date) partial sums into the current score of each id."""
    last = F.max(F.struct("_data_sentiment_date", "_sum_s", "_n_s", "_sum_m", "_n_m")).alias("_last")
    g = per_date.groupBy("tweet_id").agg(last, F.sum("_rows").cast("long").alias("times_scored"))
    return g.select(
        "tweet_id",
        (F.col("_last._sum_s") / F.col("_last._n_s")).alias("sentiment_score"),
        (F.col("_last._sum_m") / F.col("_last._n_m")).alias("sentiment_magnitude"),
        F.col("_last._data_sentiment_date").alias("scored_on"), "times_scored")


def sentiment_date_partials(sentiment: DataFrame) -> DataFrame:
    """Per (tweet_id, sentiment date): rows and sums of the non-NULL values."""
    return sentiment.where(F.col("tweet_id").isNotNull()).groupBy("tweet_id", "_data_sentiment_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("sentiment_score").alias("_sum_s"), F.count("sentiment_score").alias("_n_s"),
        F.sum("sentiment_magnitude").alias("_sum_m"), F.count("sentiment_magnitude").alias("_n_m"))


def current_post_sentiment(sentiment: DataFrame) -> DataFrame:
    """One current score per post: the mean of its latest run's rows."""
    return current_scores_from_dates(sentiment_date_partials(sentiment))


# --- scores by topic, language and time ---------------------------------------------------

def language_topic_sentiment(sentiment: DataFrame, master: DataFrame) -> DataFrame:
    pairs = matched_pairs(sentiment, master)
    return pairs.groupBy("tweet_language", "scrap_search_character").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("tweet_id").alias("posts"),
        _nonzero_avg("sentiment_score").alias("avg_score"),
        _nonzero_avg("sentiment_magnitude").alias("avg_magnitude"))


def topic_sentiment_summary(sentiment: DataFrame, master: DataFrame) -> DataFrame:
    pairs = matched_pairs(sentiment, master).where(F.col("sentiment_score").isNotNull())
    g = pairs.groupBy("scrap_search_character").agg(
        F.count_distinct("tweet_id").alias("scored_posts"), F.count(F.lit(1)).alias("pairs"),
        _nonzero_avg("sentiment_score").alias("avg_score"),
        _nonzero_avg("sentiment_magnitude").alias("avg_magnitude"),
        F.count_if(F.col("sentiment_score") > 0).alias("_pos"),
        F.count_if(F.col("sentiment_score") < 0).alias("_neg"),
        F.count_if(F.col("sentiment_score") == 0).alias("_zero"))
    return g.select("scrap_search_character", "scored_posts", "pairs", "avg_score", "avg_magnitude",
                    (F.col("_pos") / F.col("pairs")).alias("share_positive"),
                    (F.col("_neg") / F.col("pairs")).alias("share_negative"),
                    (F.col("_zero") / F.col("pairs")).alias("share_zero"))


def _dated_pairs(sentiment: DataFrame, master: DataFrame) -> DataFrame:
    return (matched_pairs(sentiment, master)
            .where(F.col("tweet_time").isNotNull() & F.col("scrap_search_character").isNotNull())
            .withColumn("day", F.to_date("tweet_time")))


def topic_daily_sentiment(sentiment: DataFrame, master: DataFrame) -> DataFrame:
    return _dated_pairs(sentiment, master).groupBy("scrap_search_character", "day").agg(
        F.count(F.lit(1)).alias("pairs"),
        _nonzero_avg("sentiment_score").alias("avg_score"),
        _nonzero_avg("sentiment_magnitude").alias("avg_magnitude"),
        F.count_if(F.col("sentiment_score") > 0).alias("positive"),
        F.count_if(F.col("sentiment_score") < 0).alias("negative"))


def topic_sentiment_rolling_7d(sentiment: DataFrame, master: DataFrame, days: int = 7) -> DataFrame:
    """Trailing average of non-zero scores per topic for every day of its span."""
    daily = (_dated_pairs(sentiment, master).where(F.col("sentiment_score") != 0.0)
             .groupBy("scrap_search_character", "day").agg(
                 F.count(F.lit(1)).alias("_n"), F.sum("sentiment_score").alias("_s"),
                 F.sum("sentiment_magnitude").alias("_m")))
    span = daily.groupBy("scrap_search_character").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    grid = span.select("scrap_search_character", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    dense = grid.join(daily, ["scrap_search_character", "day"], "left")
    w = (Window.partitionBy("scrap_search_character").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    n = F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("long")
    return dense.select(
        "scrap_search_character", "day", n.alias("pairs_7d"),
        (F.sum("_s").over(w) / F.sum("_n").over(w)).alias("avg_score_7d"),
        (F.sum("_m").over(w) / F.sum("_n").over(w)).alias("avg_magnitude_7d"))


def topic_weekly_change(sentiment: DataFrame, master: DataFrame) -> DataFrame:
    """Week-over-week change of each topic's average non-zero score."""
    weekly = (_dated_pairs(sentiment, master).where(F.col("sentiment_score") != 0.0)
              .withColumn("week_start", F.date_trunc("week", "tweet_time").cast("date"))
              .groupBy("scrap_search_character", "week_start").agg(
                  F.count(F.lit(1)).alias("pairs"), F.avg("sentiment_score").alias("avg_score")))
    prev = weekly.select(F.col("scrap_search_character").alias("_t"),
                         F.date_add("week_start", 7).alias("_w"),
                         F.col("avg_score").alias("prev_avg_score"))
    joined = weekly.join(prev, (weekly["scrap_search_character"] == prev["_t"])
                         & (weekly["week_start"] == prev["_w"]), "left")
    return joined.select("scrap_search_character", "week_start", "pairs", "avg_score", "prev_avg_score",
                         (F.col("avg_score") - F.col("prev_avg_score")).alias("change"))


def sentiment_score_histogram(sentiment: DataFrame, master: DataFrame) -> DataFrame:
    """Pairs per topic in tenth-wide score bins; a score of 1 falls in bin 9."""
    pairs = sentiment_pairs(sentiment, master).where(F.col("sentiment_score").isNotNull())
    b = F.least(F.floor(F.col("sentiment_score") * 10), F.lit(9)).cast("int")
    return pairs.groupBy("scrap_search_character", b.alias("bin")).agg(F.count(F.lit(1)).alias("pairs"))


def sentiment_extremes_per_topic(sentiment: DataFrame, master: DataFrame, k: int = 5) -> DataFrame:
    """The k most positive and k most negative scored posts of each topic."""
    cand = (matched_pairs(sentiment, master)
            .where(F.col("scrap_search_character").isNotNull() & F.col("tweet_id").isNotNull()
                   & F.col("sentiment_score").isNotNull())
            .select("scrap_search_character", "tweet_id", "tweet_text", "sentiment_score").distinct())
    ties = [F.col("tweet_id").asc(), F.col("tweet_text").asc_nulls_last()]
    pos = _top_per_group(cand, ["scrap_search_character"], [F.col("sentiment_score").desc(), *ties], k)
    neg = _top_per_group(cand, ["scrap_search_character"], [F.col("sentiment_score").asc(), *ties], k)
    cols = ["scrap_search_character", "side", "rank", "tweet_id", "tweet_text", "sentiment_score"]
    return (pos.withColumn("side", F.lit("positive")).select(cols)
            .unionByName(neg.withColumn("side", F.lit("negative")).select(cols)))


def user_sentiment_profile(sentiment: DataFrame, raw: DataFrame, min_posts: int = 3) -> DataFrame:
    """Average sentiment of each author's scored posts, authors taken from raw."""
    authors = (raw.where(F.col("id").isNotNull() & F.col("user_id").isNotNull())
               .select(F.col("id").alias("tweet_id"), "user_id").distinct())
    scored = sentiment.where(F.col("tweet_id").isNotNull()).join(authors, "tweet_id")
    g = scored.groupBy("user_id").agg(
        F.count_distinct("tweet_id").alias("scored_posts"), F.count(F.lit(1)).alias("scores"),
        _nonzero_avg("sentiment_score").alias("avg_score"),
        _nonzero_avg("sentiment_magnitude").alias("avg_magnitude"))
    names = (raw.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.min("username").alias("username")))
    return (g.where(F.col("scored_posts") >= min_posts).join(names, "user_id", "left")
            .select("user_id", "username", "scored_posts", "scores", "avg_score", "avg_magnitude"))


def hashtag_sentiment(sentiment: DataFrame, archive: DataFrame, min_posts: int = 20) -> DataFrame:
    """Average sentiment of the posts carrying each hashtag."""
    tags = (archive.select(F.col("id").cast("string").alias("tweet_id"),
                           F.explode(tags_of("hashtags")).alias("tag")).distinct())
    scored = sentiment.where(F.col("tweet_id").isNotNull()).join(tags, "tweet_id")
    g = scored.groupBy("tag").agg(
        F.count_distinct("tweet_id").alias("posts"), F.count(F.lit(1)).alias("scores"),
        _nonzero_avg("sentiment_score").alias("avg_score"),
        _nonzero_avg("sentiment_magnitude").alias("avg_magnitude"))
    return g.where(F.col("posts") >= min_posts)


# --- lexicon work ------------------------------------------------------------------------

def _labelled_posts(master: DataFrame, sentiment: DataFrame, languages=None) -> DataFrame:
    """Distinct (tweet_id, tweet_language, text) with their mean stored score."""
    labels = (sentiment.where(F.col("tweet_id").isNotNull()).groupBy("tweet_id")
              .agg(F.avg("sentiment_score").alias("label")))
    posts = master.where(F.col("tweet_id").isNotNull() & F.col("tweet_text").isNotNull()
                         & F.col("tweet_language").isNotNull())
    if languages is not None:
        posts = posts.where(F.col("tweet_language").isin(list(languages)))
    h1, h2 = text_key("tweet_text")
    keyed = (posts.select("tweet_id", "tweet_language", "tweet_text", h1.alias("_h1"), h2.alias("_h2"))
             .groupBy("tweet_id", "tweet_language", "_h1", "_h2")
             .agg(F.first("tweet_text").alias("tweet_text")))
    return keyed.join(labels, "tweet_id")


def term_sentiment_stats(master: DataFrame, sentiment: DataFrame, lexicon: DataFrame,
                         min_posts: int = 30) -> DataFrame:
    """Average stored score of the posts containing each word, per language."""
    posts = _labelled_posts(master, sentiment)
    tokens = posts.select("tweet_language", "label",
                          F.explode(F.array_distinct(word_tokens("tweet_text"))).alias("token"))
    g = tokens.groupBy("tweet_language", "token").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("label").alias("avg_label"))
    g = g.where(F.col("posts") >= min_posts)
    terms = bounded_broadcast(lexicon.select(F.col("language").alias("_lang"),
                                             F.lower(trim_white_space("term")).alias("_term")).distinct())
    joined = g.join(terms, (g["tweet_language"] == terms["_lang"]) & (g["token"] == terms["_term"]), "left")
    return joined.select("tweet_language", "token", "posts", "avg_label",
                         F.col("_term").isNotNull().alias("in_lexicon"))


def lexicon_service_agreement(master: DataFrame, sentiment: DataFrame, lexicon: DataFrame,
                              languages=QUEUE_LANGUAGES) -> DataFrame:
    """Per language, how often the lexicon agrees in sign with stored scores."""
    posts = _labelled_posts(master, sentiment, languages)
    keys = ["tweet_id", "tweet_language", "_h1", "_h2"]
    joined = lexicon_scores(posts, lexicon, keys, carry=["label"])
    agree = F.signum("sentiment_score") == F.signum("label")
    g = joined.groupBy("tweet_language").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(agree).alias("agree"),
        F.avg(F.abs(F.col("sentiment_score") - F.col("label"))).alias("mean_abs_diff"))
    return g.select("tweet_language", "posts", "agree", (F.col("agree") / F.col("posts")).alias("agreement"),
                    "mean_abs_diff")


def scoring_runs_by_date(sentiment: DataFrame, budget: int) -> DataFrame:
    """Per sentiment date: rows written, distinct posts, zero scores, and
    whether the run used its whole budget."""
    g = sentiment.groupBy("_data_sentiment_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("tweet_id").alias("distinct_ids"),
        F.count_if(F.col("sentiment_score") == 0.0).alias("zero_scores"))
    return g.withColumn("budget_full", F.col("rows") >= budget)


def topic_engagement_daily(master: DataFrame) -> DataFrame:
    """Per topic and UTC creation day: distinct posts and the sum of each
    post's largest counters in that topic."""
    per_post = (master.where(F.col("tweet_id").isNotNull() & F.col("scrap_search_character").isNotNull())
                .groupBy("scrap_search_character", "tweet_id")
                .agg(F.to_date(F.min("tweet_time")).alias("day"), F.max("tweet_likes").alias("_l"),
                     F.max("tweet_replies").alias("_r"), F.max("tweet_retweets").alias("_t")))
    return per_post.groupBy("scrap_search_character", "day").agg(
        F.count(F.lit(1)).alias("posts"), F.coalesce(F.sum("_l"), F.lit(0)).cast("long").alias("likes"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("replies"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("retweets"))


def audience_reaction_per_account(archive: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Replies each account received from others, and their mean non-zero sentiment.

    A post counts once for each account it answers, however often it was captured."""
    answered = archive.where(F.col("id").isNotNull()).select(
        F.col("id").cast("string").alias("tweet_id"), F.col("user_id").cast("string").alias("_author"),
        F.explode("reply_to.id").alias("account_id"))
    replies = (answered.where(F.col("account_id").isNotNull() & ~F.col("account_id").eqNullSafe(F.col("_author")))
               .select("tweet_id", "account_id").distinct())
    # One row per scored post, so that a post scored often does not multiply its replies.
    scores = nonzero(sentiment).groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("_scores"), F.sum("sentiment_score").alias("_score"),
        F.sum("sentiment_magnitude").alias("_magnitude"), F.count("sentiment_magnitude").alias("_magnitudes"))
    return replies.join(scores, "tweet_id", "left").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("replies"), F.count("_scores").alias("scored_replies"),
        F.try_divide(F.sum("_score"), F.sum("_scores")).alias("avg_score"),
        F.try_divide(F.sum("_magnitude"), F.sum("_magnitudes")).alias("avg_magnitude"))
