"""Every keyed job returns at most one row per key."""

import pytest

from postpulse.plans import jobs
from tests.conftest import data_dir

# Columns that identify a row of each job's result.
KEYS = {
    "search_catalog_latest": ['name'],
    "daily_search_requests": ['character'],
    "validate_search_requests": ['request_id'],
    "search_matches": ['id', 'character'],
    "pending_sentiment_queue": ['tweet_language', 'scrap_search_character', 'part_rank'],
    "lexicon_score_all_posts": ['tweet_id', 'tweet_text', 'tweet_language'],
    "language_sentiment_averages": ['tweet_language'],
    "topic_sentiment_averages": ['scrap_search_character'],
    "raw_duplicate_profile": ['character', '_data_ingest_date'],
    "late_arrival_profile": ['_data_ingest_date', 'lag_days'],
    "masterize_backlog": ['_data_ingest_date', 'character'],
    "clean_post_texts": ['id', 'tweet'],
    "load_counts_by_date": ['table_name', 'audit_date'],
    "topic_daily_volume": ['character', 'day'],
    "hourly_activity": ['language', 'weekday', 'hour'],
    "latest_post_counters": ['id'],
    "engagement_growth": ['id'],
    "archive_recapture_changes": ['id'],
    "hashtag_counts_per_topic": ['character', 'rank'],
    "top_posters_per_topic": ['character', 'rank'],
    "mention_counts": ['rank'],
    "url_domain_counts": ['host'],
    "conversation_thread_stats": ['conversation_id'],
    "topic_cooccurrence": ['topic_a', 'topic_b'],
    "reply_retweet_share_per_topic": ['character'],
    "collection_gaps": ['character', 'day'],
    "request_cap_saturation": ['request_id'],
    "master_id_multiplicity": ['tweet_id'],
    "top_liked_posts_per_topic": ['scrap_search_character', 'rank'],
    "language_mix_per_topic": ['scrap_search_character', 'tweet_language'],
    "duplicate_text_groups": ['tweet_text'],
    "text_length_distribution": ['tweet_language', 'bucket'],
    "scoring_backlog_by_group": ['tweet_language', 'scrap_search_character'],
    "sentiment_rescore_drift": ['tweet_id'],
    "scoring_coverage_by_day": ['_data_master_date', 'tweet_language'],
    "current_post_sentiment": ['tweet_id'],
    "language_topic_sentiment": ['tweet_language', 'scrap_search_character'],
    "topic_sentiment_summary": ['scrap_search_character'],
    "topic_daily_sentiment": ['scrap_search_character', 'day'],
    "topic_sentiment_rolling_7d": ['scrap_search_character', 'day'],
    "topic_weekly_change": ['scrap_search_character', 'week_start'],
    "sentiment_score_histogram": ['scrap_search_character', 'bin'],
    "sentiment_extremes_per_topic": ['scrap_search_character', 'side', 'rank'],
    "user_sentiment_profile": ['user_id'],
    "hashtag_sentiment": ['tag'],
    "term_sentiment_stats": ['tweet_language', 'token'],
    "lexicon_service_agreement": ['tweet_language'],
    "approx_daily_distinct_posts": ['_data_ingest_date'],
    "approx_distinct_users_per_topic": ['character', 'month'],
    "approx_score_quantiles_per_topic": ['scrap_search_character'],
    "approx_top_hashtags": ['tag'],
    "sample_posts_per_topic": ['scrap_search_character', 'tweet_id'],
    "stream_topic_hourly_counts": ['character', 'window_start'],
    "stream_topic_sentiment_averages": ['scrap_search_character'],
    "stream_score_new_master_posts": ['tweet_id'],
    "stream_post_engagement_upsert": ['id'],
    "stream_request_validation": ['request_id'],
    "reply_graph_components": ['user_id'],
    "reply_graph_pagerank": ['user_id'],
    "learn_language_id": ['tweet_id', 'tweet_text'],
    "learn_sentiment_model": ['tweet_id'],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_rows_are_unique_on_their_key(spark, name, folder):
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert df.groupBy(*KEYS[name]).count().where("count > 1").count() == 0
