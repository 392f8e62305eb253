"""Approximate queries stay within their stated error of the exact answer."""

import pytest

from postpulse.plans import jobs
from tests.compare import duck
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_daily_distinct_posts_within_two_percent(spark, root):
    exact = duck(root, """
        SELECT _data_ingest_date, count(DISTINCT id) AS n, count(*) AS rows FROM raw_posts GROUP BY 1
        UNION ALL SELECT NULL, count(DISTINCT id), count(*) FROM raw_posts""")
    want = {}
    for day, n, rows in zip(exact["_data_ingest_date"], exact["n"], exact["rows"]):
        want[None if str(day) in ("NaT", "None") else day.date()] = (n, rows)
    got = jobs.approx_daily_distinct_posts(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        n, rows = want[r["_data_ingest_date"]]
        assert r["rows"] == rows
        assert abs(r["approx_posts"] - n) <= 0.02 * n


def test_distinct_users_within_five_percent_and_combinable(spark, root):
    from postpulse.operators import sketches
    from postpulse.plans.jobs import load
    exact = duck(root, """
        SELECT character, date_trunc('month', _data_ingest_date) AS month,
               count(DISTINCT user_id) AS n, count(*) AS rows FROM raw_posts GROUP BY 1, 2""")
    want = {(r.character, r.month.date()): (r.n, r.rows) for r in exact.itertuples()}
    got = jobs.approx_distinct_users_per_topic(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        n, rows = want[(r["character"], r["month"])]
        assert r["rows"] == rows and abs(r["approx_users"] - n) <= 0.05 * n
    whole = duck(root, "SELECT character, count(DISTINCT user_id) AS n FROM raw_posts GROUP BY 1")
    whole = dict(zip(whole.character, whole.n))
    merged = sketches.combine_user_sketches(
        sketches.user_sketches_per_topic_month(load(spark, root, "raw_posts"))).collect()
    for r in merged:
        assert abs(r["approx_users"] - whole[r["character"]]) <= 0.05 * whole[r["character"]]


def test_score_quantiles_within_rank_bound(spark, root):
    pairs = duck(root, """
        SELECT m.scrap_search_character AS t, s.sentiment_score AS s
        FROM post_sentiment s JOIN master_posts m ON s.tweet_id = m.tweet_id
        WHERE s.sentiment_score IS NOT NULL AND m.scrap_search_character IS NOT NULL""")
    groups = {t: sorted(g.s) for t, g in pairs.groupby("t")}
    got = jobs.approx_score_quantiles_per_topic(spark, root).collect()
    assert {r["scrap_search_character"] for r in got} == set(groups)
    for r in got:
        scores = groups[r["scrap_search_character"]]
        n = len(scores)
        assert r["pairs"] == n and r["p10"] <= r["p50"] <= r["p90"]
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(scores) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_top_hashtags_bounds(spark, root):
    counts = duck(root, r"""
        WITH t AS (SELECT DISTINCT id, unnest(list_distinct(list_filter(list_transform(
            regexp_extract_all(hashtags, '''([^'']*)''', 1),
            lambda e: lower(regexp_replace(trim(e), '^#', ''))), lambda x: length(x) > 0))) AS tag
            FROM raw_posts WHERE id IS NOT NULL)
        SELECT tag, count(*) AS n, (SELECT count(DISTINCT id) FROM t) AS total FROM t GROUP BY tag""")
    total = int(counts.total.iloc[0])
    exact = dict(zip(counts.tag, counts.n))
    got = {r["tag"]: r["est_posts"] for r in jobs.approx_top_hashtags(spark, root).collect()}
    for tag, n in exact.items():
        if n >= 0.01 * total:
            assert tag in got
    for tag, est in got.items():
        assert exact[tag] >= 0.005 * total
        assert abs(est - exact[tag]) <= 0.005 * total


def test_sample_counts_membership_and_seed(spark, root):
    cand = duck(root, """SELECT scrap_search_character AS t, count(DISTINCT tweet_id) AS n FROM master_posts
                         WHERE scrap_search_character IS NOT NULL AND tweet_id IS NOT NULL GROUP BY 1""")
    want = {t: min(50, n) for t, n in zip(cand.t, cand.n)}
    a = jobs.sample_posts_per_topic(spark, root, seed=7).collect()
    b = jobs.sample_posts_per_topic(spark, root, seed=7).collect()
    c = jobs.sample_posts_per_topic(spark, root, seed=8).collect()
    per = {}
    for r in a:
        per.setdefault(r[0], set()).add(r[1])
    assert {t: len(s) for t, s in per.items()} == want
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(a) == len(c)
