"""Source mixing and sharding on small tables with known answers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import mixing, sharding


def test_targets_reshare_what_caps_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights 5, 2, 1, 5 of 1200 words: a stops at 30, b at 300, the last at 270; c takes the rest.
    assert got == pytest.approx({"a": 30, "b": 300, "c": 600, None: 270})


def test_split_quotas_are_disjoint_and_whole():
    quotas = np.array([40, 0, 7, 93])
    parts = [mixing.split_quotas(quotas, 9, shard, 1) for shard in range(9)]
    for source, quota in enumerate(quotas):
        held = sorted(p for start, stop in parts for p in range(start[source], stop[source]))
        assert held == list(range(quota))
    sizes = [int((stop - start).sum()) for start, stop in parts]
    assert max(sizes) - min(sizes) <= 4


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), ("a", "b", None)[i % 3] if i % 10 else "hot", "x") for i in range(900)]
    rows += [(5000, None, "a", "y"), (5001, "", "b", "y"), (None, "one two", "a", "y")] + [(6000, "same text", "a", "z")] * 5
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


@pytest.mark.parametrize("block_words", [300, 200_000])
def test_mix_meets_targets(documents, block_words):
    taken = mixing.assign(documents, block_words=block_words)
    rows = taken.select("row.doc_id", "row.source", "size", "target", F.size("shards").alias("n")).collect()
    assert len(rows) == documents.count() and max(r.n for r in rows) <= 3
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size * r.n for r in own) == pytest.approx(own[0].target, abs=12)
    again = mixing.assign(documents, block_words=block_words).select("row.doc_id", "shards")
    assert sorted(map(str, again.collect())) == sorted(map(str, taken.select("row.doc_id", "shards").collect()))
    mixed = mixing.mix(documents, block_words=block_words)
    assert mixed.columns == documents.columns and mixed.count() == sum(r.n for r in rows)


def test_shards_hold_every_row_once(documents):
    placed = sharding.shuffle_into_shards(documents, shards=7, bucket_bytes=2000).select("row.*", "shard", "slot").collect()
    assert sorted(str(r[:4]) for r in placed) == sorted(str(tuple(r)) for r in documents.collect())
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_empty_tables(documents):
    assert mixing.assign(documents.limit(0)).count() == 0
    assert mixing.mix(documents.limit(0)).count() == 0
    assert sharding.shuffle_into_shards(documents.limit(0)).count() == 0
