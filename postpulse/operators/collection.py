"""Reports on collection: raw landing rows, the post archive and requests.

Counts of distinct posts are staged as aggregates (first per post, then per
group) so that every shuffle carries partially aggregated rows; a topic that
holds a large share of the rows is reduced on the map side before it is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.convert import (decimal_text_to_double, INTEGER_TEXT, integer_text_to_long,
                                 millis_text_to_timestamp, millis_to_timestamp)
from ..functions.text import (MENTION, clean_text, code_points, is_blank, link_host, trim_white_space,
                              list_text_elements, mentions, tags_of)
from .ingest import placed_matches, valid_requests
from .master import new_raw_rows


def _top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                   rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, the rank as INT."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int")))


def _top_overall(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows overall, numbered; the cut happens per partition first."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# --- raw quality --------------------------------------------------------------------

def _finite_number(text: str) -> Column:
    d = decimal_text_to_double(text)
    return F.coalesce(d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), F.lit(False))


def raw_problems(raw: DataFrame) -> DataFrame:
    """Raw rows that masterize cannot convert cleanly, each with its problems
    in a fixed order; rows without problems are left out."""
    def bad_counter(c: str) -> Column:
        return ~F.coalesce(F.col(c).rlike(INTEGER_TEXT), F.lit(False))
    checks = [
        ("null_id", F.col("id").isNull()),
        ("bad_id", F.col("id").isNotNull() & ~F.col("id").rlike(r"\A[0-9]{1,19}\z")),
        ("bad_created_at", ~_finite_number("created_at")),
        ("bad_nlikes", bad_counter("nlikes")),
        ("bad_nreplies", bad_counter("nreplies")),
        ("bad_nretweets", bad_counter("nretweets")),
        ("empty_text", is_blank("tweet")),
    ]
    problems = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    out = raw.select("id", "created_at", "nlikes", "nreplies", "nretweets", "character",
                     "_data_ingest_date", problems.alias("problems"))
    return out.where(F.size("problems") > 0)


def raw_duplicate_profile(raw: DataFrame) -> DataFrame:
    """Repetition per topic and ingest date: rows, distinct rows, distinct ids,
    ids whose counters change within the group, rows without id."""
    # Each stage is a partial aggregate, so repeated copies of a row, however
    # many, collapse on the map side before anything is shuffled.
    distinct_rows = raw.groupBy(*schemas.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_triple = distinct_rows.groupBy("character", "_data_ingest_date", "id",
                                       "nlikes", "nreplies", "nretweets").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"))
    per_id = per_triple.groupBy("character", "_data_ingest_date", "id").agg(
        F.sum("_rows").alias("_rows"), F.sum("_distinct_rows").alias("_distinct_rows"),
        F.count(F.lit(1)).alias("_triples"))
    return per_id.groupBy("character", "_data_ingest_date").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_distinct_rows").cast("long").alias("distinct_rows"),
        F.count("id").alias("distinct_ids"),
        F.count_if(F.col("id").isNotNull() & (F.col("_triples") >= 2)).alias("changed_ids"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("_rows"))), F.lit(0)).cast("long")
        .alias("null_id_rows"))


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Days between a post's creation (UTC) and its ingest, per ingest date."""
    lag = F.datediff(F.col("_data_ingest_date"), F.to_date(millis_text_to_timestamp("created_at")))
    return (raw.select("_data_ingest_date", lag.cast("int").alias("lag_days"), "id")
            .groupBy("_data_ingest_date", "lag_days")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids")))


def masterize_backlog(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Rows the next masterize run would insert, per ingest date and topic."""
    backlog = new_raw_rows(raw, master)
    return backlog.groupBy("_data_ingest_date", "character").agg(
        F.count(F.lit(1)).alias("pending_rows"),
        F.count_distinct("id").alias("pending_ids"),
        F.min(millis_text_to_timestamp("created_at")).alias("oldest_post_time"))


def clean_post_texts(raw: DataFrame) -> DataFrame:
    """The master cleaning applied to each distinct (id, text) of raw."""
    texts = raw.where(F.col("tweet").isNotNull()).select("id", "tweet").distinct()
    cleaned = clean_text("tweet")
    return texts.select(
        "id", "tweet", cleaned.alias("clean_text"), code_points(cleaned).alias("clean_length"),
        F.size(F.regexp_extract_all("tweet", F.lit(MENTION), 0)).cast("long").alias("mentions_removed"))


def load_counts_by_date(raw: DataFrame, master: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Rows and distinct ids loaded into each layer per audit date, with the
    running row count of the table."""
    def per_date(df: DataFrame, table: str, date_col: str, id_col: str) -> DataFrame:
        return df.groupBy(F.col(date_col).alias("audit_date")).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(id_col).alias("distinct_ids")).withColumn("table_name", F.lit(table))
    counts = (per_date(raw, "raw_posts", "_data_ingest_date", "id")
              .unionByName(per_date(master, "master_posts", "_data_master_date", "tweet_id"))
              .unionByName(per_date(sentiment, "post_sentiment", "_data_sentiment_date", "tweet_id")))
    w = (Window.partitionBy("table_name").orderBy(F.col("audit_date").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select("table_name", "audit_date", "row_count", "distinct_ids",
                         F.sum("row_count").over(w).cast("long").alias("cumulative_rows"))


# --- volume and engagement -------------------------------------------------------------

def topic_daily_volume(raw: DataFrame) -> DataFrame:
    """Observations, distinct posts and authors per topic and creation day."""
    day = F.to_date(millis_text_to_timestamp("created_at"))
    return (raw.select("character", day.alias("day"), "id", "user_id")
            .groupBy("character", "day")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_distinct("id").alias("distinct_posts"),
                 F.count_distinct("user_id").alias("distinct_users")))


def hourly_activity(archive: DataFrame) -> DataFrame:
    """Distinct posts per language, UTC weekday (1 = Monday) and UTC hour."""
    t = millis_to_timestamp("created_at")
    return (archive.select("language", (F.weekday(t) + 1).cast("int").alias("weekday"),
                           F.hour(t).cast("int").alias("hour"), "id")
            .groupBy("language", "weekday", "hour")
            .agg(F.count_distinct("id").alias("posts")))


def _counter(c: str) -> Column:
    return integer_text_to_long(c)


def id_date_stats(raw: DataFrame) -> DataFrame:
    """Per (id, ingest date): rows and the largest readable counters."""
    return (raw.where(F.col("id").isNotNull())
            .groupBy("id", "_data_ingest_date")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.max(_counter("nlikes")).alias("likes"),
                 F.max(_counter("nreplies")).alias("replies"),
                 F.max(_counter("nretweets")).alias("retweets")))


def post_stats_from_dates(per_date: DataFrame) -> DataFrame:
    """Fold per-(id, date) stats into one row per id; values of the latest date win."""
    last = F.max(F.struct("_data_ingest_date", "likes", "replies", "retweets")).alias("_last")
    return per_date.groupBy("id").agg(
        F.min("_data_ingest_date").alias("first_seen"),
        F.max("_data_ingest_date").alias("last_seen"),
        F.sum("observations").cast("long").alias("observations"), last
    ).select("id", "first_seen", "last_seen", "observations",
             F.col("_last.likes").alias("likes"), F.col("_last.replies").alias("replies"),
             F.col("_last.retweets").alias("retweets"))


def latest_post_counters(raw: DataFrame) -> DataFrame:
    """Latest readable counters of every collected post, keyed by id."""
    return post_stats_from_dates(id_date_stats(raw))


def engagement_growth(raw: DataFrame) -> DataFrame:
    """Likes gained between the first and the last collection date of a post."""
    per_date = id_date_stats(raw)
    g = per_date.groupBy("id").agg(
        F.count(F.lit(1)).alias("_dates"),
        F.min(F.struct("_data_ingest_date", "likes")).alias("_first"),
        F.max(F.struct("_data_ingest_date", "likes")).alias("_last"))
    return g.where(F.col("_dates") >= 2).select(
        "id",
        F.col("_first._data_ingest_date").alias("first_date"),
        F.col("_last._data_ingest_date").alias("last_date"),
        F.col("_first.likes").alias("first_likes"),
        F.col("_last.likes").alias("last_likes"),
        (F.col("_last.likes") - F.col("_first.likes")).alias("like_gain"),
        F.datediff("_last._data_ingest_date", "_first._data_ingest_date").alias("days_between"))


def archive_recapture_changes(archive: DataFrame) -> DataFrame:
    """Archive posts delivered more than once and how their counters moved."""
    distinct_rows = archive.groupBy(*schemas.POST_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    g = distinct_rows.groupBy("id").agg(
        F.sum("_n").cast("long").alias("captures"),
        F.count(F.lit(1)).alias("distinct_captures"),
        F.min("nlikes").alias("min_likes"), F.max("nlikes").alias("max_likes"),
        F.min("nretweets").alias("_min_rt"), F.max("nretweets").alias("_max_rt"),
        F.count_distinct("tweet").alias("_texts"))
    return g.where(F.col("captures") >= 2).select(
        "id", "captures", "distinct_captures", "min_likes", "max_likes",
        (F.col("max_likes") - F.col("min_likes")).alias("likes_gain"),
        (F.col("_max_rt") - F.col("_min_rt")).alias("retweets_gain"),
        (F.col("_texts") > 1).alias("text_changed"))


# --- content -----------------------------------------------------------------------

def raw_tags(raw: DataFrame) -> DataFrame:
    """Distinct (character, id, tag) of raw rows with an id."""
    return (raw.where(F.col("id").isNotNull())
            .select("character", "id", F.explode(tags_of(list_text_elements("hashtags"))).alias("tag"))
            .distinct())


def hashtag_counts_per_topic(raw: DataFrame, k: int = 20) -> DataFrame:
    """The k most used tags of each topic, counted over distinct posts."""
    counts = raw_tags(raw).groupBy("character", "tag").agg(F.count(F.lit(1)).alias("posts"))
    top = _top_per_group(counts, ["character"], [F.col("posts").desc(), F.col("tag").asc()], k)
    return top.select("character", "rank", "tag", "posts")


def top_posters_per_topic(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k authors with most distinct posts in each topic."""
    per_user = (raw.where(F.col("id").isNotNull() & F.col("user_id").isNotNull())
                .groupBy("character", "user_id")
                .agg(F.count_distinct("id").alias("posts"), F.min("username").alias("username")))
    top = _top_per_group(per_user, ["character"], [F.col("posts").desc(), F.col("user_id").asc()], k)
    return top.select("character", "rank", "user_id", "username", "posts")


def mention_counts(raw: DataFrame, k: int = 100) -> DataFrame:
    """The k most mentioned handles over distinct (id, text) of raw."""
    texts = raw.where(F.col("id").isNotNull()).select("id", "tweet").distinct()
    handles = texts.select("id", F.explode(mentions("tweet")).alias("handle"))
    per_handle = handles.groupBy("handle", "id").agg(F.count(F.lit(1)).alias("_n")).groupBy("handle").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("_n").cast("long").alias("mentions"))
    top = _top_overall(per_handle, [F.col("posts").desc(), F.col("handle").asc()], k)
    return top.select("rank", "handle", "posts", "mentions")


def url_domain_counts(archive: DataFrame) -> DataFrame:
    """Distinct posts and distinct (post, link) pairs per link host."""
    links = (archive.select("id", F.explode("urls").alias("url"))
             .where(F.instr("url", "://") > 0)
             .select("id", "url", link_host("url").alias("host")).distinct())
    per_post = links.groupBy("host", "id").agg(F.count(F.lit(1)).alias("_links"))
    return per_post.groupBy("host").agg(F.count(F.lit(1)).alias("posts"),
                                        F.sum("_links").cast("long").alias("links"))


def conversation_thread_stats(archive: DataFrame) -> DataFrame:
    """Size and time span of every archived thread with two or more posts."""
    t = millis_to_timestamp("created_at")
    g = archive.groupBy("conversation_id").agg(
        F.count_distinct("id").alias("posts"),
        F.count_distinct("user_id").alias("authors"),
        F.min(t).alias("first_post"), F.max(t).alias("last_post"),
        F.count_distinct(F.when(F.size("reply_to") > 0, F.col("id"))).alias("replies"))
    return g.where(F.col("posts") >= 2).select(
        "conversation_id", "posts", "authors", "first_post", "last_post", "replies")


def topic_cooccurrence(raw: DataFrame) -> DataFrame:
    """Posts collected under two different topics, per unordered topic pair.

    The topics of one post are bounded by the searches that found it, so the
    pairs are generated from each post's small topic set."""
    topics = (raw.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.array_sort(F.collect_set("character")).alias("_t"))
              .where(F.size("_t") >= 2))
    pairs = topics.select(F.explode(F.flatten(F.transform(
        "_t", lambda a, i: F.transform(F.slice("_t", i + 2, F.size("_t")),
                                       lambda b: F.struct(a.alias("topic_a"), b.alias("topic_b"))))))
        .alias("_p"))
    return pairs.groupBy(F.col("_p.topic_a").alias("topic_a"), F.col("_p.topic_b").alias("topic_b")).agg(
        F.count(F.lit(1)).alias("shared_posts"))


def reply_retweet_share_per_topic(raw: DataFrame) -> DataFrame:
    """Share of retweets and of replies among each topic's distinct posts."""
    reply_text = trim_white_space("reply_to")
    is_reply = F.coalesce(~reply_text.isin("[]", "None", ""), F.lit(False))
    is_retweet = F.coalesce(F.lower("retweet") == "true", F.lit(False))
    per_post = (raw.where(F.col("id").isNotNull()).groupBy("character", "id")
                .agg(F.max(is_retweet.cast("int")).alias("_rt"), F.max(is_reply.cast("int")).alias("_re")))
    g = per_post.groupBy("character").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("_rt").cast("long").alias("retweets"),
        F.sum("_re").cast("long").alias("replies"))
    return g.select("character", "posts", "retweets", "replies",
                    (F.col("retweets") / F.col("posts")).alias("retweet_share"),
                    (F.col("replies") / F.col("posts")).alias("reply_share"))


def collection_gaps(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """(topic, day) pairs without raw rows between the first and last ingest date."""
    from .search import latest_catalog
    span = raw.agg(F.min("_data_ingest_date").alias("lo"), F.max("_data_ingest_date").alias("hi")).first()
    topics = latest_catalog(catalog).where(F.length("query") > 0).select(F.col("name").alias("character"))
    if span is None or span["lo"] is None:
        return topics.select("character", F.lit(None).cast("date").alias("day"),
                             F.lit(None).cast("string").alias("backfill_date")).limit(0)
    days = topics.select("character", F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]))).alias("day"))
    seen = raw.select("character", F.col("_data_ingest_date").alias("day")).distinct()
    gaps = days.join(seen, ["character", "day"], "left_anti")
    return gaps.select("character", "day",
                       F.date_format(F.date_sub("day", 1), "yyyy-MM-dd").alias("backfill_date"))


# --- requests ------------------------------------------------------------------------

def _posts_met_twice(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """(window, _again): how often a window holds a post once more, at its next time.

    A post has one time of creation, so that only faulty captures are joined."""
    times = matches.groupBy("query", "id").agg(F.array_sort(F.collect_set("_time")).alias("_times")).where(F.size("_times") > 1)
    steps = F.transform(F.slice("_times", 2, F.size("_times")),
                        lambda newer, i: F.struct(F.get("_times", i).alias("_older"), newer.alias("_newer")))
    steps = times.select("query", F.explode(steps).alias("_s")).select("query", "_s.*")
    steps = steps.groupBy("query", "_older", "_newer").agg(F.count("*").alias("_n")).alias("s")
    inside = F.expr("s.query = w.query AND _older >= _low AND _newer < _high")
    return windows.alias("w").join(steps, inside).groupBy("window").agg(F.sum("_n").alias("_again"))


def request_cap_saturation(requests: DataFrame, archive: DataFrame, cap: int) -> DataFrame:
    """Matches per valid request, and whether the cap cut any off.

    All is read off the places that a window covers among the matches of its
    query, once for all requests that ask for the same."""
    valid = valid_requests(requests)
    matches, windows = placed_matches(valid, archive)
    matched = F.col("_upto") - F.col("_before")
    oldest = matches.select("query", "_place", "created_at")
    counts = (windows.withColumn("_place", F.least(F.col("_upto"), F.col("_before") + cap))
              .join(_posts_met_twice(matches, windows), "window", "left").join(oldest, ["query", "_place"], "left"))
    counts = counts.select("window", matched.alias("matched"),
                           (F.col("_posts") - F.coalesce("_again", F.lit(0))).alias("matched_ids"),
                           (matched > cap).alias("capped"), F.least(matched, F.lit(cap)).cast("long").alias("loaded"),
                           F.when(matched > 0, millis_to_timestamp("created_at")).alias("oldest_loaded"))
    return valid.join(counts, "window").select(
        "request_id", "matched", "matched_ids", "capped", "loaded", "oldest_loaded")
