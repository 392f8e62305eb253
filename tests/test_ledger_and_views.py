"""Scores bought once per text, and permanent views that follow the tables."""

import os
from collections import Counter

import pytest

from postpulse import schemas
from postpulse.plans import jobs, ledger, views
from postpulse.session import table_path
from postpulse.sources.tables import create_layer_tables, read_table
from tests.conftest import data_dir
from tests.test_golden import master_rows, sentiment_rows


def metered(folder: str, broken: str | None = None):
    """A made-up scorer that writes down each call and fails for one text."""
    def make():
        def score(text, language):
            if text == broken:
                raise ValueError("service unavailable")
            with open(os.path.join(folder, "calls"), "a") as calls:
                calls.write(f"{language} {text}\n")
            return len(text) * 1.5, 2.0
        return score
    return make


def calls(folder: str) -> Counter:
    path = os.path.join(folder, "calls")
    return Counter(open(path).read().splitlines()) if os.path.exists(path) else Counter()


def test_each_text_is_paid_for_once(spark, scratch):
    # Made-up posts: shared texts, one id with two texts, no id, and rows that never wait.
    posts = [("1", "en", "a", "x"), ("2", "en", "b", "x"), ("3", "es", "a", "x"), ("4", "en", "a", "X"),
             ("4", "en", "a", "xx"), (None, "en", "a", "no id"), ("5", "en", "a", ""), ("6", "de", "a", "x"),
             ("7", "en", "a", "y" * 400), ("8", "en", "a", None), ("9", "en", "a", "scored")]
    master_rows(spark, posts).write.parquet(table_path(scratch, "master_posts"))
    sentiment_rows(spark, [("9", 0.0, 0.0), (None, 1.0, 1.0)]).write.parquet(table_path(scratch, "post_sentiment"))
    done = ledger.score_backlog(spark, scratch, make_scorer=metered(scratch))
    assert done == {"texts_scored": 6, "posts_scored": 5}
    kept = {(r.tweet_text, r.tweet_language): (r.sentiment_score, r.posts)
            for r in read_table(spark, scratch, "text_scores").collect()}
    assert kept == {("x", "en"): (1.5, 2), ("x", "es"): (1.5, 1), ("X", "en"): (1.5, 1), ("xx", "en"): (3.0, 1),
                    ("no id", "en"): (7.5, 0), ("", "en"): (0.0, 1)}
    scores = {r.tweet_id: r.sentiment_score for r in read_table(spark, scratch, "post_sentiment").collect() if r.tweet_id}
    assert scores == {"1": 1.5, "2": 1.5, "3": 1.5, "4": 1.5, "5": 0.0, "9": 0.0}
    assert set(calls(scratch).values()) == {1}
    # A new post with a known text gets its score without a call.
    master_rows(spark, [("10", "en", "a", "xx")]).write.mode("append").parquet(table_path(scratch, "master_posts"))
    done = ledger.score_backlog(spark, scratch, make_scorer=metered(scratch))
    assert done == {"texts_scored": 0, "posts_scored": 1}
    assert sum(calls(scratch).values()) == 6 and read_table(spark, scratch, "text_scores").count() == 6


def test_results_outlive_a_failed_run(spark, scratch):
    posts = [(str(i), "en", "a", f"text {i}") for i in range(40)]
    master_rows(spark, posts).write.parquet(table_path(scratch, "master_posts"))
    for broken in ("text 7", "text 31"):
        with pytest.raises(Exception, match="service unavailable"):
            ledger.score_backlog(spark, scratch, make_scorer=metered(scratch, broken), texts_at_once=4)
    paid = {f"en {r.tweet_text}" for r in read_table(spark, scratch, "text_scores").collect()}
    before = calls(scratch)
    assert 0 < len(paid) < 40
    ledger.score_backlog(spark, scratch, make_scorer=metered(scratch), texts_at_once=4)
    assert set((calls(scratch) - before)) == {f"en text {i}" for i in range(40)} - paid
    assert read_table(spark, scratch, "text_scores").count() == 40
    assert read_table(spark, scratch, "post_sentiment").count() == 40


def test_views_of_empty_tables_fill_with_them(spark, scratch):
    create_layer_tables(spark, scratch)
    views.publish_views(spark, scratch)
    reader = spark.newSession()
    assert [reader.table(view).count() for view in views.VIEWS] == [0, 0]
    assert reader.table("v_sentiment_enriched").columns == schemas.ENRICHED_COLUMNS
    read_table(spark, data_dir("sf0.001"), "master_posts").write.mode("append").partitionBy(
        "_data_master_date").parquet(table_path(scratch, "master_posts"))
    assert reader.table("v_tweets_data_pending_sentiment").count() == jobs.pending_sentiment_queue(spark, scratch).count()


def test_published_views_count_new_scores(spark):
    rows = {r.view_name: r for r in jobs.publish_layer_views(spark, data_dir("sf0.001")).collect()}
    queue, enriched = rows["v_tweets_data_pending_sentiment"], rows["v_sentiment_enriched"]
    assert queue.rows_before == jobs.pending_sentiment_queue(spark, data_dir("sf0.001")).count()
    assert enriched.rows_after > enriched.rows_before
