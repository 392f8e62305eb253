"""Small hand-built tables with known answers, odd rows included."""

import datetime as dt


from postpulse import schemas
from postpulse.operators import enrich, pending, scoring, search

# All ids, texts, topics and scores below are made up for the test.
D = dt.date(2024, 3, 1)


def master_rows(spark, rows):
    """rows: (id, language, topic, text)"""
    data = [(i, dt.datetime(2024, 1, 1), t, lang, 0, 0, 0, "q", topic, D, D) for i, lang, topic, t in rows]
    return spark.createDataFrame(data, schemas.MASTER)


def sentiment_rows(spark, rows):
    return spark.createDataFrame([(i, s, m, D) for i, s, m in rows], schemas.SENTIMENT)


def test_enriched_averages(spark):
    m = master_rows(spark, [("1", "en", "a", "x"), ("2", "en", "b", "x"), ("3", "es", "a", "x"),
                            ("4", "fr", "c", "x"), ("5", "en", "a", "x"), ("5", "en", "b", "x"),
                            ("6", None, "a", "x"), ("7", "en", "a", "x")])
    s = sentiment_rows(spark, [("1", 0.5, 0.5), ("2", -0.25, 1.0), ("3", 1.0, 1.0), ("4", 0.0, 0.5),
                               ("5", 0.75, 0.25), ("6", -1.0, 0.5), ("7", 0.0, 1.0), ("9", 0.25, 0.25)])
    out = enrich.enrich(s, m).select("tweet_id", "scrap_search_character", *schemas.AVERAGE_COLUMNS).collect()
    got = sorted((r[0], r[1], *r[2:]) for r in out if r[0] != "9") + [tuple(r) for r in out if r[0] == "9"]
    assert got == [
        ("1", "a", 0.4375, 0.5, 0.3125, 0.5625), ("2", "b", 0.4375, 0.5, 0.25, 0.625),
        ("3", "a", 1.0, 1.0, 0.3125, 0.5625), ("4", "c", None, None, None, None),
        ("5", "a", 0.4375, 0.5, 0.3125, 0.5625), ("5", "b", 0.4375, 0.5, 0.25, 0.625),
        ("6", "a", None, None, 0.3125, 0.5625), ("7", "a", 0.4375, 0.5, 0.3125, 0.5625),
        ("9", None, None, None, None, None)]


def test_enriched_view_joins_scores_and_posts_once_for_both_averages(spark, scratch):
    master_rows(spark, [("1", "en", "a", "x"), ("1", "en", "a", "x"), ("2", "ja", "b", "x"), (None, "en", "a", "x")]
                ).write.parquet(f"{scratch}/master")
    sentiment_rows(spark, [("1", 0.5, 0.5), ("1", -1.0, None), ("2", 0.5, None), (None, 1.0, 1.0)]
                   ).write.parquet(f"{scratch}/sentiment")
    out = enrich.enrich(spark.read.parquet(f"{scratch}/sentiment"), spark.read.parquet(f"{scratch}/master"))
    got = sorted(tuple(r) for r in out.where("tweet_id is not null").select("tweet_id", *schemas.AVERAGE_COLUMNS).collect())
    assert got == [("1", -0.25, 0.5, -0.25, 0.5)] * 4 + [("2", 0.5, None, 0.5, None)]
    assert [tuple(r) for r in out.where("tweet_id is null").select(*schemas.AVERAGE_COLUMNS).collect()] == [(None,) * 4]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "tweet_text" in line for line in plan.splitlines()) == 1


def test_queue_ranks_before_length_filter(spark):
    m = master_rows(spark, [(str(i), "en", "g", "x" * n) for i, n in enumerate([450, 400, 399, 10])])
    none = sentiment_rows(spark, [])
    q = pending.pending_queue(m, none, k=3).collect()
    assert [(r["tweet_length"], r["part_rank"]) for r in q] == [(399, 3)]


def test_queue_languages_and_texts(spark):
    m = master_rows(spark, [("1", "de", "g", "a"), ("2", "EN", "g", "a"), ("3", None, "g", "a"),
                            ("4", "en", "g", ""), ("5", "en", "g", None)])
    q = pending.pending_queue(m, sentiment_rows(spark, [])).collect()
    assert [(r["tweet_id"], r["tweet_text"]) for r in q] == [("4", "")]


def test_budget_takes_highest_ranks_first(spark):
    m = master_rows(spark, [("1", "en", "a", "xxx"), ("2", "en", "a", "xx"), ("3", "en", "a", "x"),
                            ("4", "en", "b", "x")])
    taken = pending.take_budget(pending.pending_queue(m, sentiment_rows(spark, []), ordered=False), 2).collect()
    assert [(r["scrap_search_character"], r["part_rank"]) for r in taken] == [("a", 3), ("a", 2)]


def test_scoring_one_copy_removes_all_and_null_ids_stay(spark):
    m = master_rows(spark, [("1", "en", "a", "x"), ("1", "en", "b", "x"), (None, "en", "a", "y")])
    s = sentiment_rows(spark, [("1", 0.0, 0.0), (None, 0.5, 0.5)])
    rows = pending.unscored_rows(m, s).collect()
    assert [r["tweet_id"] for r in rows] == [None]


def raw_rows(spark, rows):
    """rows: (id, username, character, ingest date)"""
    out = []
    for i, user, topic, day in rows:
        r = {c: None for c in schemas.RAW_COLUMNS}
        r.update(id=i, created_at="1629072000000.0", tweet="@x hi", username=user, nlikes="1",
                 nreplies="2", nretweets="3", character=topic, _data_ingest_date=day, search="q")
        out.append(tuple(r[c] for c in schemas.RAW_COLUMNS))
    return spark.createDataFrame(out, schemas.RAW)


def test_lexicon_scores(spark):
    lex = spark.createDataFrame([("en", "love", 1.0), ("en", "good", 0.5), ("en", "GOOD ", 0.5),
                                 ("en", "bad", -0.5), ("en", "meh", None), ("es", "love", -1.0)],
                                schemas.LEXICON)
    posts = spark.createDataFrame([("1", "Love, good!", "en"), ("2", "good bad", "en"),
                                   ("3", "nothing here", "en"), ("4", "", "en"), ("5", "love love", "es")],
                                  "tweet_id string, tweet_text string, tweet_language string")
    out = {r["tweet_id"]: (r["sentiment_score"], r["sentiment_magnitude"], r["matched_terms"])
           for r in scoring.lexicon_scores(posts, lex, ["tweet_id"]).collect()}
    assert out == {"1": (0.75, 0.75, 2), "2": (0.0, 0.5, 2), "3": (0.0, 0.0, 0), "4": (0.0, 0.0, 0),
                   "5": (-1.0, 1.0, 2)}


def test_catalog_last_line_wins(spark):
    cat = spark.createDataFrame([(1, "a", "x", None), (2, "a", "y", "extra"), (3, "A", "z", None)],
                                schemas.CATALOG)
    out = sorted(tuple(r) for r in search.latest_catalog(cat).collect())
    assert out == [("A", "z", 3, True), ("a", "y", 2, True)]


def test_request_checks(spark):
    rows = [(1, "a", "q", "2024-01-01 00:00:00", "2024-01-02 00:00:00", "2024-01-01"),
            (2, "a", "q", None, None, None), (3, "", "q", "", "", ""), (4, None, None, None, None, None),
            (5, "a", "q", None, None, "01/04/2026"), (6, "a", "q -x", None, None, None),
            (7, "a", "q", "2024-01-05 10:00:00", None, None)]
    req = spark.createDataFrame([(*r, dt.datetime(2024, 1, 1)) for r in rows], schemas.REQUESTS)
    out = {r["request_id"]: (r["valid"], r["error"], r["since"], r["until"])
           for r in search.validate_requests(req).collect()}
    assert out[1][1] == "date with start_date"
    assert out[2] == (True, None, None, None)
    assert out[3] == (True, None, None, None)
    assert out[4][1] == "missing character"
    assert out[5][1] == "bad date"
    assert out[6][1] == "unsupported query"
    assert out[7] == (True, None, dt.datetime(2024, 1, 5, 10), None)


def test_daily_requests_previous_day(spark):
    cat = spark.createDataFrame([(1, "a", "x y", None)], schemas.CATALOG)
    r = search.daily_requests(cat, dt.date(2024, 3, 1)).first()
    assert (r["date"], r["since"], r["until"]) == ("2024-02-29", dt.datetime(2024, 2, 29),
                                                   dt.datetime(2024, 2, 29, 23, 59, 59))


def test_match_whole_tokens_any_case(spark):
    posts = spark.createDataFrame([(1, "Game TAP!"), (2, "game taps"), (3, "tap")], "id long, tweet string")
    q = spark.createDataFrame([("game (click OR tap)",)], "query string")
    got = search.match_queries(posts, ["id"], "tweet", search.query_words(q)).collect()
    assert [r["id"] for r in got] == [1]
