"""Runs that write tables, checked on scratch copies of the small tables."""

import datetime as dt
import random
import re

import pandas as pd
import pytest

from postpulse.operators import collection, scoring
from postpulse.plans import jobs
from postpulse.session import table_path
from tests.conftest import TABLES, data_dir


def copy_tables(spark, source: str, target: str) -> str:
    for t in TABLES:
        spark.read.parquet(table_path(source, t)).write.parquet(table_path(target, t))
    return target


@pytest.fixture()
def tables(spark, scratch):
    return copy_tables(spark, data_dir("sf0.001"), scratch)


def _tokens(text):
    return [t.lower() for t in re.findall(r"[^\W]+", text or "")]


def brute_force_drain(master: pd.DataFrame, sentiment: pd.DataFrame, lexicon: pd.DataFrame, budget: int):
    """Round by round in pandas, straight from the definition."""
    lex = lexicon[lexicon.weight.notna()].copy()
    lex["term"] = lex.term.str.strip().str.lower()
    lex = lex.groupby(["language", "term"]).weight.mean().to_dict()
    rows = master.drop_duplicates()
    scored_ids = set(sentiment.tweet_id.dropna())
    rows = rows[~rows.tweet_id.isin(scored_ids)]
    rows = rows[rows.tweet_language.isin(["en", "es", "fr", "pt", "ja"])].reset_index(drop=True)
    rows["len"] = rows.tweet_text.map(lambda t: len(t) if t is not None else None)
    alive = pd.Series(True, index=rows.index)
    out, r = [], 0
    while True:
        cur = rows[alive].copy()
        cur["_id"] = cur.tweet_id.fillna("￿")
        cur["_t"] = cur.tweet_text.fillna("￿")
        cur = cur.sort_values(["len", "_id", "_t"], ascending=[False, True, True], na_position="last")
        cur["rank"] = cur.groupby(["tweet_language", "scrap_search_character"], dropna=False).cumcount() + 1
        q = cur[(cur["rank"] <= 100) & (cur["len"] < 400)]
        q = q.assign(_topic=q.scrap_search_character.fillna("￿"))
        q = q.sort_values(["rank", "tweet_language", "_topic"], ascending=[False, True, True]).head(budget)
        if q.empty:
            return out
        for idx, row in q.iterrows():
            ws = [lex[(row.tweet_language, t)] for t in _tokens(row.tweet_text) if (row.tweet_language, t) in lex]
            s = sum(ws) / len(ws) if ws else 0.0
            m = sum(abs(w) for w in ws) / len(ws) if ws else 0.0
            out.append((row.tweet_id, round(s, 9), round(m, 9), r))
            alive[idx] = False
            if row.tweet_id is not None:
                alive[rows.tweet_id == row.tweet_id] = False
        r += 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drain_matches_brute_force(spark, folder):
    root = data_dir(folder)
    key = lambda x: tuple((v is None, str(v)) for v in x)
    got = sorted(((r[0], round(r[1], 9), round(r[2], 9), r[4])
                  for r in jobs.drain_scoring_queue(spark, root).collect()), key=key)
    read = lambda t: spark.read.parquet(table_path(root, t)).toPandas()
    want = brute_force_drain(read("master_posts").astype(object).where(lambda d: d.notna(), None),
                             read("post_sentiment"), read("sentiment_lexicon"), 150)
    assert got == sorted(want, key=key)


def test_only_groups_that_stay_blocked_are_left_out(spark):
    from postpulse.operators import pending
    # In group b the first long text may go, because its id has a short text in group c.
    rows = [(f"{group}{n}", "en", group, 500) for group in "ab" for n in range(100)]
    rows += [("a", "en", "a", 5), ("b", "en", "b", 5), ("b0", "en", "c", 5), (None, "en", None, 5)]
    frame = spark.createDataFrame(rows, "tweet_id string, tweet_language string, scrap_search_character string, tweet_length long")
    left = pending.without_blocked_groups(frame).groupBy("scrap_search_character").count().collect()
    assert {tuple(r) for r in left} == {("b", 101), ("c", 1), (None, 1)}


def test_custom_scorer_agrees_with_lexicon(spark):
    """A Python scorer built from the same lexicon gives the built-in scores."""
    root = data_dir("sf0.001")
    lex = spark.read.parquet(table_path(root, "sentiment_lexicon")).toPandas()
    lex = lex[lex.weight.notna()].assign(term=lambda d: d.term.str.strip().str.lower())
    table = lex.groupby(["language", "term"]).weight.mean().to_dict()

    def make():
        def score(text, lang):
            ws = [table[(lang, t)] for t in _tokens(text) if (lang, t) in table]
            return (sum(ws) / len(ws), sum(map(abs, ws)) / len(ws)) if ws else (0.0, 0.0)
        return score

    posts = jobs.lexicon_score_all_posts(spark, root)
    mine = scoring.score_with(posts.select("tweet_id", "tweet_text", "tweet_language"), make)
    a = sorted((r[0], r[1], round(r[3], 9), round(r[4], 9)) for r in mine.collect())
    b = sorted((r[0], r[1], round(r[3], 9), round(r[4], 9)) for r in posts.collect())
    assert a == b


def test_registered_custom_scorer_job_matches_python(spark):
    """The registered example scorer, recomputed in plain Python over the queue."""
    from postpulse.plans import statements
    from tests.compare import duck
    root = data_dir("sf0.001")
    queue = duck(root, statements.statement("pending_sentiment_queue"))
    pos = {"love", "great", "good", "best", "fun", "awesome", "nice", "epic"}
    neg = {"hate", "bad", "worst", "awful", "boring", "broken", "trash", "lag"}
    want = []
    for i, text, lang, topic, rank in zip(queue.tweet_id, queue.tweet_text, queue.tweet_language,
                                          queue.scrap_search_character, queue.part_rank):
        words = _tokens(text)
        p, n = sum(w in pos for w in words), sum(w in neg for w in words)
        score = ((p - n) / (p + n), (p + n) / len(words)) if p + n else (0.0, 0.0)
        want.append((i, topic, int(rank), round(score[0], 9), round(score[1], 9)))
    got = [(r["tweet_id"], r["scrap_search_character"], r["part_rank"], round(r["sentiment_score"], 9),
            round(r["sentiment_magnitude"], 9)) for r in jobs.score_with_custom_scorer(spark, root).collect()]
    key = lambda x: tuple((v is None, str(v)) for v in x)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_rehearsed_day_reports_growth_and_leaves_the_tables_alone(spark):
    root = data_dir("sf0.001")
    stages = {r.stage: r for r in jobs.daily_flow_run(spark, root).collect()}
    assert list(stages) == ["collect", "masterize", "score"]
    for stage, table in zip(stages.values(), ["raw_posts", "master_posts", "post_sentiment"]):
        assert stage.table_rows == spark.read.parquet(table_path(root, table)).count() + stage.rows_added


def test_requests_meet_posts_with_odd_times(spark):
    """A time in microseconds or of 1970 stops nothing and is found by open requests only."""
    from postpulse import schemas
    from postpulse.operators import ingest
    noon = 1_780_315_200_000  # 2026-06-01 12:00 UTC
    posts = spark.createDataFrame([(1, noon, "red"), (2, noon * 1000, "red"), (3, 5, "red"), (4, noon, "blue")],
                                  "id long, created_at long, tweet string")
    asked = spark.createDataFrame(
        [(1, "a", "red", None, None, None, None), (2, "a", "red", None, None, "2026-06-01", None),
         (3, "a", "red", "1960-01-01 00:00:00", "2026-06-02 00:00:00", None, None),
         (4, "a", "red", "2026-06-02 00:00:00", "2026-06-01 00:00:00", None, None)], schemas.REQUESTS)
    got = {(r.request_id, r.id) for r in ingest.request_matches(asked, posts).collect()}
    assert got == {(1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (3, 3)}


def test_windows_hold_each_of_their_days_once(spark):
    from postpulse.operators import ingest
    def time(day):
        return None if day is None else dt.datetime(1970, 1, 1) + dt.timedelta(days=day, hours=5)
    cases = [(0, 0), (1, 1), (5, 12), (3, 700), (None, 9), (7, None), (None, None), (9, 8), (20604, 20604), (65534, 65535)]
    windows = spark.createDataFrame([(i, time(a), time(b)) for i, (a, b) in enumerate(cases)],
                                    "i int, since timestamp, until timestamp")
    found = {}
    for r in ingest.window_intervals(windows).collect():
        found.setdefault(r.i, []).append((r["_level"], r["_block"]))
    for i, (a, b) in enumerate(cases):
        low, high = a or 0, 65535 if b is None else b
        days = {low - 1, low, low + 1, (low + high) // 2, high - 1, high, high + 1} & set(range(65536))
        for day in days:
            assert sum(day >> level == block for level, block in found.get(i, [])) == (low <= day <= high), (a, b, day)
        assert len(found.get(i, [])) <= 32


def test_newest_matches_are_cut_between_equal_captures(spark):
    from postpulse import schemas
    from postpulse.operators import ingest
    # Made-up posts: three captures of the newest are equal, and two requests ask for the same.
    posts = [{"id": 1, "created_at": 9000, "tweet": "red", "nlikes": 1}] * 3 + [
        {"id": 1, "created_at": 9000, "tweet": "red", "nlikes": 2}, {"id": 2, "created_at": 5000, "tweet": "Red"}]
    asked = spark.createDataFrame([(n, "a", "red", None, None, None, None) for n in (1, 2)], schemas.REQUESTS)
    archive = spark.createDataFrame(posts, schemas.ARCHIVE)
    for limit, likes in ((1, [2]), (3, [1, 1, 2]), (5, [0, 1, 1, 1, 2])):
        rows = ingest.newest_matches(asked, archive, limit).collect()
        for request in (1, 2):
            assert sorted(r.nlikes or 0 for r in rows if r.request_id == request) == likes


def test_only_posts_within_some_window_are_searched(spark):
    from postpulse import schemas
    from postpulse.operators import ingest
    day = 86_400_000
    posts = spark.createDataFrame([{"id": n, "created_at": n * day, "tweet": "red"} for n in range(1, 9)]
                                  + [{"id": 9, "tweet": "red"}], schemas.ARCHIVE)

    def searched(*dates):
        asked = spark.createDataFrame([(n, "a", "red", None, None, d, None) for n, d in enumerate(dates)], schemas.REQUESTS)
        matches, _ = ingest.placed_matches(ingest.valid_requests(asked), posts)
        return sorted(r["id"] for r in matches.collect())

    assert searched("1970-01-04") == [3]
    assert searched("1970-01-04", "1970-01-06") == [3, 4, 5]
    assert searched("1970-01-04", None) == list(range(1, 10))
    assert searched() == []


def stored_rows(spark, job):
    """The rows a job returns, and how many it stored on the way."""
    from pathlib import Path
    from postpulse.session import checkpoint_root
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    result = job().collect()
    return result, sum(spark.read.parquet(str(p)).count() for p in set(folder.iterdir()) - before if any(p.glob("*.parquet")))


def posts_and_requests(spark):
    """60 made-up posts, a minute apart, and 40 requests that each start at another one."""
    from postpulse import schemas
    noon = 1_780_315_200_000  # 2026-06-01 12:00 UTC
    posts = [{"id": n, "created_at": noon + n * 60_000, "tweet": "red"} for n in range(60)]
    # One faulty post has two times.
    posts.append({"id": 59, "created_at": noon, "tweet": "red"})
    asked = [(n, "a", "red", f"2026-06-01 12:{n:02d}:00", None, None, None) for n in range(40)]
    return spark.createDataFrame(asked, schemas.REQUESTS), spark.createDataFrame(posts, schemas.ARCHIVE)


def test_cap_report_stores_each_match_once_for_all_requests(spark):
    from postpulse.operators import collection
    asked, archive = posts_and_requests(spark)
    result, stored = stored_rows(spark, lambda: collection.request_cap_saturation(asked, archive, 30))
    noon = dt.datetime(2026, 6, 1, 12)
    assert sorted(tuple(r) for r in result) == [
        (n, 60 - n + (n == 0), 60 - n, 60 - n > 30, min(60 - n, 30), noon + dt.timedelta(minutes=max(n, 30)))
        for n in range(40)]
    assert stored <= 61 + 2 * 40


def test_newest_matches_store_no_row_per_request_and_post(spark):
    from postpulse.operators import ingest
    asked, archive = posts_and_requests(spark)
    result, stored = stored_rows(spark, lambda: ingest.newest_matches(asked, archive, 30))
    assert sorted((r.request_id, r.id) for r in result) == [(n, i) for n in range(40) for i in range(max(n, 30), 60)]
    assert stored <= 2 * 61 + 4 * 40
