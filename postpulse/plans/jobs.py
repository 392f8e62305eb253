"""Read-only jobs over a folder of tables: the flow's views and the reports.

Each function takes (spark, root), reads whole tables below ``root`` and
returns a lazily planned DataFrame.  Dated runs use ``RUN_DATE`` unless the
matching function in ``runs`` is called with another date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import collection
from ..operators import enrich as enrich_ops
from ..operators import graph
from ..operators import ingest as ingest_ops
from ..operators import learn
from ..operators import master as master_ops
from ..operators import pending as pending_ops
from ..operators import scoring as scoring_ops
from ..operators import search as search_ops
from ..operators import sentiment_reports as reports
from ..operators import sketches
from ..operators.common import text_key
from ..session import checkpoint_root, fresh_work_dir, prepare
from ..streaming import flows
from ..sources.tables import read_table

RUN_DATE = dt.date(2026, 7, 1)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


# --- searches and collection ------------------------------------------------

def search_catalog_latest(spark: SparkSession, root: str) -> DataFrame:
    """One query per topic name; the last line of a repeated name wins."""
    return search_ops.latest_catalog(load(spark, root, "search_catalog"))


def daily_search_requests(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """One request per tracked topic covering the day before the run date."""
    return search_ops.daily_requests(load(spark, root, "search_catalog"), run_date)


def validate_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every logged request with its resolved UTC bounds or first failure."""
    return search_ops.validate_requests(load(spark, root, "search_requests"))


def search_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every (archived post, catalog search) pair the post satisfies."""
    archive = load(spark, root, "post_archive")
    searches = search_ops.catalog_searches(load(spark, root, "search_catalog")).select(
        F.col("name").alias("character"), "query")
    h1, h2 = text_key("tweet")
    matched = search_ops.match_queries(archive.select("id", h1.alias("_h1"), h2.alias("_h2"), "tweet"),
                                       ["id", "_h1", "_h2"], "tweet", search_ops.query_words(searches))
    pairs = matched.select("id", "query").distinct().join(search_ops.bounded_broadcast(searches), "query")
    # The earliest capture counts, even one whose text did not match yet.
    created = archive.groupBy("id").agg(F.min("created_at").alias("created_at"))
    return pairs.join(created, "id").select(
        "id", "character", F.col("query").alias("search_query"), F.timestamp_millis("created_at").alias("created_at"))


def ingest_posts(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Raw rows from running every valid logged request against the archive."""
    return ingest_ops.ingest_posts(load(spark, root, "search_requests"),
                                   load(spark, root, "post_archive"), run_date)


# --- mastering ----------------------------------------------------------------

def masterize_posts(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Master rows the next run adds: raw posts whose id is not yet mastered."""
    return master_ops.masterize(load(spark, root, "raw_posts"),
                                load(spark, root, "master_posts"), run_date)


def rebuild_master_full(spark: SparkSession, root: str) -> DataFrame:
    """Master rebuilt from the whole raw history, one run per ingest date."""
    return master_ops.rebuild_master(load(spark, root, "raw_posts"))


# --- queue, scoring and serving -------------------------------------------------

def pending_sentiment_queue(spark: SparkSession, root: str) -> DataFrame:
    """The 100 longest unscored posts per language and topic, under 400 characters."""
    return pending_ops.pending_queue(load(spark, root, "master_posts"),
                                     load(spark, root, "post_sentiment"))


def unscored_posts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct master rows without any sentiment row."""
    return pending_ops.unscored_rows(load(spark, root, "master_posts"),
                                     load(spark, root, "post_sentiment"))


def score_pending_lexicon(spark: SparkSession, root: str, run_date=RUN_DATE,
                          budget: int = pending_ops.SCORING_BUDGET, make_scorer=None,
                          source: str | None = None) -> DataFrame:
    """Scores for one budget of the queue, as sentiment rows.

    The lexicon scores, unless ``make_scorer`` gives a scorer of the user's
    own; it is read from ``source`` when it lies in another folder."""
    queue = pending_ops.pending_queue(load(spark, root, "master_posts"),
                                      load(spark, root, "post_sentiment"), ordered=False)
    taken = pending_ops.take_budget(queue, budget)
    if make_scorer:
        return scoring_ops.to_sentiment_rows(scoring_ops.score_with(taken, make_scorer), run_date)
    scored = scoring_ops.score_rows(taken, load(spark, source or root, "sentiment_lexicon"),
                                    ["tweet_language", "scrap_search_character", "part_rank"])
    return scoring_ops.to_sentiment_rows(scored, run_date)


def lexicon_score_all_posts(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon scores of every distinct master post in the queue languages."""
    master = load(spark, root, "master_posts")
    h1, h2 = text_key("tweet_text")
    posts = (master.where(F.col("tweet_language").isin(list(pending_ops.QUEUE_LANGUAGES))
                          & F.col("tweet_text").isNotNull())
             .select("tweet_id", "tweet_language", "tweet_text", h1.alias("_h1"), h2.alias("_h2")))
    keys = ["tweet_id", "tweet_language", "_h1", "_h2"]
    distinct_posts = posts.groupBy(*keys).agg(F.first("tweet_text").alias("tweet_text"))
    scores = scoring_ops.lexicon_scores(distinct_posts, load(spark, root, "sentiment_lexicon"), keys,
                                        carry=["tweet_text"])
    return scores.select("tweet_id", "tweet_text", "tweet_language",
                         "sentiment_score", "sentiment_magnitude", "matched_terms")


def sentiment_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Each stored score with its post and its language and topic averages."""
    return enrich_ops.enrich(load(spark, root, "post_sentiment"),
                             load(spark, root, "master_posts"))


def language_sentiment_averages(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero sentiment averages per post language."""
    return enrich_ops.language_averages(load(spark, root, "post_sentiment"),
                                        load(spark, root, "master_posts"))


def topic_sentiment_averages(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero sentiment averages per tracked topic."""
    return enrich_ops.topic_averages(load(spark, root, "post_sentiment"),
                                     load(spark, root, "master_posts"))


# --- collection reports ---------------------------------------------------------

def raw_posts_validation(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose id, time, counters or text cannot be used, with their problems."""
    return collection.raw_problems(load(spark, root, "raw_posts"))


def raw_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Repetition in raw per topic and ingest date."""
    return collection.raw_duplicate_profile(load(spark, root, "raw_posts"))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Days between creation and ingest, per ingest date."""
    return collection.late_arrival_profile(load(spark, root, "raw_posts"))


def masterize_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows and posts waiting for the next masterize run."""
    return collection.masterize_backlog(load(spark, root, "raw_posts"), load(spark, root, "master_posts"))


def clean_post_texts(spark: SparkSession, root: str) -> DataFrame:
    """The master text cleaning applied to every distinct raw text."""
    return collection.clean_post_texts(load(spark, root, "raw_posts"))


def load_counts_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct ids loaded into each layer per audit date."""
    return collection.load_counts_by_date(load(spark, root, "raw_posts"), load(spark, root, "master_posts"),
                                          load(spark, root, "post_sentiment"))


def topic_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Observations, distinct posts and authors per topic and creation day."""
    return collection.topic_daily_volume(load(spark, root, "raw_posts"))


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct archived posts per language, UTC weekday and hour."""
    return collection.hourly_activity(load(spark, root, "post_archive"))


def latest_post_counters(spark: SparkSession, root: str) -> DataFrame:
    """Latest readable counters of every collected post."""
    return collection.latest_post_counters(load(spark, root, "raw_posts"))


def engagement_growth(spark: SparkSession, root: str) -> DataFrame:
    """Likes gained between a post's first and last collection date."""
    return collection.engagement_growth(load(spark, root, "raw_posts"))


def archive_recapture_changes(spark: SparkSession, root: str) -> DataFrame:
    """Archive posts delivered more than once and how their counters moved."""
    return collection.archive_recapture_changes(load(spark, root, "post_archive"))


def hashtag_counts_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most used hashtags of each topic."""
    return collection.hashtag_counts_per_topic(load(spark, root, "raw_posts"))


def top_posters_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """The ten authors with most distinct posts in each topic."""
    return collection.top_posters_per_topic(load(spark, root, "raw_posts"))


def mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """The hundred most mentioned handles."""
    return collection.mention_counts(load(spark, root, "raw_posts"))


def url_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts per linked host."""
    return collection.url_domain_counts(load(spark, root, "post_archive"))


def conversation_thread_stats(spark: SparkSession, root: str) -> DataFrame:
    """Size and time span of archived threads with two or more posts."""
    return collection.conversation_thread_stats(load(spark, root, "post_archive"))


def topic_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Posts shared by two topics, per topic pair."""
    return collection.topic_cooccurrence(load(spark, root, "raw_posts"))


def reply_retweet_share_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Share of retweets and replies among each topic's posts."""
    return collection.reply_retweet_share_per_topic(load(spark, root, "raw_posts"))


def collection_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a tracked topic got no collected rows."""
    return collection.collection_gaps(load(spark, root, "raw_posts"), load(spark, root, "search_catalog"))


def request_cap_saturation(spark: SparkSession, root: str) -> DataFrame:
    """Archive matches per valid request and whether the cap cut any off."""
    return collection.request_cap_saturation(load(spark, root, "search_requests"), load(spark, root, "post_archive"),
                                             ingest_ops.POSTS_PER_REQUEST)


# --- master and sentiment reports ----------------------------------------------------

def master_id_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    """Ids held by several master rows and what makes the copies differ."""
    return reports.master_id_multiplicity(load(spark, root, "master_posts"))


def top_liked_posts_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """The ten most liked posts of each topic."""
    return reports.top_liked_posts_per_topic(load(spark, root, "master_posts"))


def language_mix_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Share of each language among a topic's posts."""
    return reports.language_mix_per_topic(load(spark, root, "master_posts"))


def duplicate_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """Identical cleaned texts posted under three or more ids."""
    return reports.duplicate_text_groups(load(spark, root, "master_posts"))


def text_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned post lengths per language in fifty-character buckets."""
    return reports.text_length_distribution(load(spark, root, "master_posts"))


def scoring_backlog_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Unscored backlog per language and topic, and groups the queue cannot reach."""
    return reports.scoring_backlog_by_group(load(spark, root, "master_posts"), load(spark, root, "post_sentiment"))


def orphan_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Scores of posts missing from master, and whether raw holds them."""
    return reports.orphan_sentiment(load(spark, root, "post_sentiment"), load(spark, root, "master_posts"),
                                    load(spark, root, "raw_posts"))


def sentiment_rescore_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the scores of posts scored more than once differ."""
    return reports.sentiment_rescore_drift(load(spark, root, "post_sentiment"))


def scoring_coverage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Share of newly mastered posts that have been scored."""
    return reports.scoring_coverage_by_day(load(spark, root, "master_posts"), load(spark, root, "post_sentiment"))


def current_post_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """One current score per post, from its latest run."""
    return reports.current_post_sentiment(load(spark, root, "post_sentiment"))


def language_topic_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero averages per language and topic, with pair and post counts."""
    return reports.language_topic_sentiment(load(spark, root, "post_sentiment"), load(spark, root, "master_posts"))


def topic_sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per topic."""
    return reports.topic_sentiment_summary(load(spark, root, "post_sentiment"), load(spark, root, "master_posts"))


def topic_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Daily sentiment per topic by post creation day."""
    return reports.topic_daily_sentiment(load(spark, root, "post_sentiment"), load(spark, root, "master_posts"))


def topic_sentiment_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day sentiment per topic, gaps included."""
    return reports.topic_sentiment_rolling_7d(load(spark, root, "post_sentiment"),
                                              load(spark, root, "master_posts"))


def topic_weekly_change(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week change of each topic's average non-zero score."""
    return reports.topic_weekly_change(load(spark, root, "post_sentiment"), load(spark, root, "master_posts"))


def sentiment_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Scores per topic in tenth-wide bins."""
    return reports.sentiment_score_histogram(load(spark, root, "post_sentiment"),
                                             load(spark, root, "master_posts"))


def sentiment_extremes_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """The five most positive and negative scored posts of each topic."""
    return reports.sentiment_extremes_per_topic(load(spark, root, "post_sentiment"),
                                                load(spark, root, "master_posts"))


def user_sentiment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average sentiment of authors with at least three scored posts."""
    return reports.user_sentiment_profile(load(spark, root, "post_sentiment"), load(spark, root, "raw_posts"))


def hashtag_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Average sentiment of posts carrying each hashtag."""
    return reports.hashtag_sentiment(load(spark, root, "post_sentiment"), load(spark, root, "post_archive"))


def scoring_runs_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Rows, posts and zero scores written per scoring date, and whether the
    run used its whole budget."""
    return reports.scoring_runs_by_date(load(spark, root, "post_sentiment"), pending_ops.SCORING_BUDGET)


def topic_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts and summed engagement per topic and creation day."""
    return reports.topic_engagement_daily(load(spark, root, "master_posts"))


def audience_reaction_per_account(spark: SparkSession, root: str) -> DataFrame:
    """How people feel in the replies that each account receives."""
    return reports.audience_reaction_per_account(load(spark, root, "post_archive"), load(spark, root, "post_sentiment"))


def term_sentiment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Candidate lexicon terms: mean stored score of posts containing each word."""
    return reports.term_sentiment_stats(load(spark, root, "master_posts"), load(spark, root, "post_sentiment"),
                                        load(spark, root, "sentiment_lexicon"))


def lexicon_service_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the lexicon agrees in sign with stored scores, per language."""
    return reports.lexicon_service_agreement(load(spark, root, "master_posts"),
                                             load(spark, root, "post_sentiment"),
                                             load(spark, root, "sentiment_lexicon"))


# --- approximate and sampled ------------------------------------------------------------

def approx_daily_distinct_posts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct posts per ingest date and in total."""
    return sketches.approx_daily_distinct_posts(load(spark, root, "raw_posts"))


def approx_distinct_users_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per topic and ingest month, from mergeable sketches."""
    return sketches.approx_distinct_users_per_topic(load(spark, root, "raw_posts"))


def approx_score_quantiles_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Approximate score percentiles per topic."""
    return sketches.approx_score_quantiles_per_topic(load(spark, root, "post_sentiment"),
                                                     load(spark, root, "master_posts"))


def approx_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Tags carried by at least one percent of tagged posts."""
    return sketches.approx_top_hashtags(load(spark, root, "raw_posts"))


def sample_posts_per_topic(spark: SparkSession, root: str, n: int = 50, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of fifty posts per topic for manual review."""
    return sketches.sample_posts_per_topic(load(spark, root, "master_posts"), n, seed)


# --- runs that work through the queue ----------------------------------------------------

def drain_scoring_queue(spark: SparkSession, root: str) -> DataFrame:
    """Every score added by daily budgeted rounds until the queue is empty."""
    from .runs import drain_scoring_queue as drain  # runs builds on this module
    return drain(spark, root, RUN_DATE)


def daily_flow_run(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Rows that each stage of one day adds, run on copies of the layer tables."""
    from .runs import rehearse_day
    return rehearse_day(spark, root, run_date)


def score_texts_once(spark: SparkSession, root: str) -> DataFrame:
    """The whole backlog scored with one call per distinct text and language."""
    from .ledger import score_texts_once as score_once
    return score_once(spark, root)


def publish_layer_views(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the permanent views, as another session sees them, around one scoring run."""
    from .views import publish_layer_views as publish
    return publish(spark, root)


def hand_over_to_stream(spark: SparkSession, root: str) -> DataFrame:
    """Master filled by batch runs, by a stream through May 2026, then by batch runs again."""
    from .runs import hand_over_to_stream as hand_over
    return hand_over(spark, root)


def post_stats_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored table of latest counters, merged one ingest date at a time."""
    from .runs import build_post_stats
    return build_post_stats(spark, root, f"{fresh_work_dir(spark, 'post-stats')}/post_stats")


def rescore_with_new_scorer(spark: SparkSession, root: str, run_date=RUN_DATE, make_scorer=None) -> DataFrame:
    """New scores for every post that holds one, by the lexicon or a scorer of
    the user's own; ``runs.replace_scores`` stores them."""
    posts = scoring_ops.posts_to_rescore(load(spark, root, "post_sentiment"), load(spark, root, "master_posts"))
    if make_scorer:
        scored = scoring_ops.score_with(posts, make_scorer)
    else:
        scored = scoring_ops.score_rows(posts, load(spark, root, "sentiment_lexicon"), ["tweet_id"])
    return scoring_ops.to_sentiment_rows(scored, run_date)


def score_with_custom_scorer(spark: SparkSession, root: str) -> DataFrame:
    """The queue scored on the executors by a scoring function of the user's own
    (here a small word-polarity example)."""
    scorer = scoring_ops.word_polarity_scorer(
        positive=["love", "great", "good", "best", "fun", "awesome", "nice", "epic"],
        negative=["hate", "bad", "worst", "awful", "boring", "broken", "trash", "lag"])
    queue = pending_ops.pending_queue(load(spark, root, "master_posts"),
                                      load(spark, root, "post_sentiment"), ordered=False)
    return scoring_ops.score_with(queue, scorer)


# --- streams, run until caught up with the tables -----------------------------------------

def _stream_job(spark: SparkSession, root: str, flow, purpose: str) -> DataFrame:
    prepare(spark)
    return flow(spark, root, fresh_work_dir(spark, purpose))


def stream_ingest_posts(spark: SparkSession, root: str) -> DataFrame:
    """Archive posts streamed through the catalog searches into raw rows."""
    return _stream_job(spark, root, flows.ingest_stream, "stream-ingest")


def stream_masterize_posts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows streamed into master as they arrive."""
    return _stream_job(spark, root, flows.masterize_stream, "stream-masterize")


def stream_collect_to_scores(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """The whole flow live: archive posts collected, mastered and scored by chained streams."""
    work = fresh_work_dir(spark, "stream-flow")
    return flows.collect_to_scores(spark, root, f"{work}/progress", f"{work}/tables", run_date)


def stream_distinct_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw deduplicated on the fly, with the copies of each distinct row."""
    return _stream_job(spark, root, flows.distinct_raw_stream, "stream-distinct")


def stream_topic_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live hourly collection counts per topic, late rows included."""
    return _stream_job(spark, root, flows.topic_hourly_counts_stream, "stream-hourly")


def stream_topic_sentiment_averages(spark: SparkSession, root: str) -> DataFrame:
    """Each topic's non-zero averages kept current as scores stream in."""
    return _stream_job(spark, root, flows.topic_sentiment_averages_stream, "stream-averages")


def stream_score_new_master_posts(spark: SparkSession, root: str) -> DataFrame:
    """Each newly mastered post scored once with the lexicon."""
    return _stream_job(spark, root, flows.score_new_master_stream, "stream-score")


def stream_post_engagement_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Highest counters per archived post as captures stream in."""
    return _stream_job(spark, root, flows.engagement_upsert_stream, "stream-engagement")


def stream_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Requests validated as they arrive, routed to requests or quarantine."""
    return _stream_job(spark, root, flows.request_validation_stream, "stream-requests")


# --- reply graph --------------------------------------------------------------------

def reply_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Communities of accounts connected by replies, labelled by their smallest id."""
    checkpoint_root(spark)
    return graph.connected_components(load(spark, root, "post_archive"))


def reply_graph_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Accounts ranked by PageRank in the weighted reply graph."""
    checkpoint_root(spark)
    return graph.pagerank(load(spark, root, "post_archive"))


# --- learned models --------------------------------------------------------------------

def learn_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Languages predicted for posts marked undetermined, by a model trained
    on posts with a known language."""
    master = load(spark, root, "master_posts")
    if learn.training_rows_for_language(master).limit(1).count() == 0:
        return learn.identify_languages(master, None)
    model, _ = learn.train_language_id(master)
    return learn.identify_languages(master, model)


def learn_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """Scores predicted for posts never scored, by a model trained on stored scores."""
    master, sentiment = load(spark, root, "master_posts"), load(spark, root, "post_sentiment")
    if learn.labelled_rows(master, sentiment).limit(1).count() == 0:
        return spark.createDataFrame([], "tweet_id string, predicted_score double, predicted_label string")
    model, _ = learn.train_sentiment(master, sentiment)
    return learn.predict_unscored(master, sentiment, model)
