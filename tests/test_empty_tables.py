"""Every job runs on a folder where no table exists yet (all read as empty)."""

import pytest

from postpulse.plans import jobs
from tests.test_keys import KEYS

NAMES = sorted(set(KEYS) | {"sentiment_enriched", "ingest_posts", "masterize_posts", "rebuild_master_full",
                            "unscored_posts", "score_pending_lexicon", "drain_scoring_queue",
                            "score_with_custom_scorer", "stream_ingest_posts", "stream_masterize_posts",
                            "stream_distinct_raw_rows", "orphan_sentiment", "raw_posts_validation"})


@pytest.mark.parametrize("name", NAMES)
def test_job_on_absent_tables(spark, scratch, name):
    rows = getattr(jobs, name)(spark, scratch).collect()
    if name != "approx_daily_distinct_posts":
        assert rows == []
    else:
        assert [(r["_data_ingest_date"], r["rows"]) for r in rows] == [(None, 0)]
