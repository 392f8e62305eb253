"""Streams that write the layer tables, and archive files loaded from JSON lines."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.plans import jobs

DAY = dt.date(2026, 7, 1)


def test_earliest_capture_counts_even_if_it_did_not_match(spark, scratch):
    # Made-up captures of an edited post.
    posts = [{"id": 1, "tweet": "other", "created_at": 1000}, {"id": 1, "tweet": "Vexa!", "created_at": 3000},
             {"id": 2, "tweet": "vexas", "created_at": 1000}]
    spark.createDataFrame(posts, schemas.ARCHIVE).write.parquet(f"{scratch}/post_archive.parquet")
    spark.createDataFrame([(1, "v", "vexa", None)], schemas.CATALOG).write.parquet(f"{scratch}/search_catalog.parquet")
    found = jobs.search_matches(spark, scratch).select("id", "character", F.unix_millis("created_at")).collect()
    assert [tuple(r) for r in found] == [(1, "v", 1000)]
