"""Readers and writers of the stored layers."""

import json
import os

from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.sources.archive import parse_lines, read_archive
from postpulse.sources.catalog import read_catalog_csv
from postpulse.sources.tables import append_table, create_layer_tables, read_table, swap_in
from postpulse.session import table_path


# Catalog lines and post records below are made up for the test.


def test_catalog_csv_keeps_line_order_and_ignores_extra_fields(spark, scratch):
    path = os.path.join(scratch, "searches.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('alpha,vaelor alpha\nbeta,"vaelor (beta OR bet)"\nalpha,vaelor alfa,legacy\nempty,\n')
    rows = [tuple(r) for r in read_catalog_csv(spark, path).orderBy("line_no").collect()]
    assert rows == [(1, "alpha", "vaelor alpha", None), (2, "beta", "vaelor (beta OR bet)", None),
                    (3, "alpha", "vaelor alfa", "legacy"), (4, "empty", "", None)]


def test_archive_json_lines_and_csv(spark, scratch):
    record = {"id": 7, "created_at": 1629072000000, "tweet": "hi", "hashtags": ["#a"], "retweet": True,
              "reply_to": [{"screen_name": "s", "name": "n", "id": "1"}], "nlikes": 3}
    path = os.path.join(scratch, "archive.jsonl")
    with open(path, "w") as f:
        f.write(json.dumps(record) + "\n")
    df = read_archive(spark, path, "json")
    assert df.schema == schemas.ARCHIVE
    r = df.first()
    assert (r["id"], r["hashtags"], r["retweet"], r["reply_to"][0]["id"]) == (7, ["#a"], True, "1")
    csv_path = os.path.join(scratch, "archive.csv")
    with open(csv_path, "w") as f:
        f.write('id,tweet,nlikes,hashtags\n8,hello,4,"[""#b""]"\n')
    c = read_archive(spark, csv_path, "csv").select("id", "tweet", "nlikes", "hashtags").first()
    assert tuple(c) == (8, "hello", 4, ["#b"])


def test_layer_tables_created_once_and_read_typed(spark, scratch):
    assert create_layer_tables(spark, scratch) == ["raw_posts", "master_posts", "post_sentiment"]
    assert create_layer_tables(spark, scratch) == []
    for name in ("raw_posts", "master_posts", "post_sentiment", "search_catalog"):
        assert read_table(spark, scratch, name).schema == schemas.TABLE_SCHEMAS[name]


def test_append_by_name_and_swap(spark, scratch):
    create_layer_tables(spark, scratch)
    target = table_path(scratch, "post_sentiment")
    reordered = spark.createDataFrame([(0.5, "1", 0.25)], "sentiment_magnitude double, tweet_id string, "
                                      "sentiment_score double").withColumn(
        "_data_sentiment_date", F.lit("2024-01-01").cast("date"))
    append_table(reordered, target, schemas.SENTIMENT, "_data_sentiment_date")
    row = read_table(spark, scratch, "post_sentiment").first()
    assert (row["tweet_id"], row["sentiment_score"], row["sentiment_magnitude"]) == ("1", 0.25, 0.5)
    staged = os.path.join(scratch, "staged")
    spark.createDataFrame([], schemas.SENTIMENT).write.parquet(staged)
    previous = swap_in(spark, staged, target)
    assert spark.read.parquet(previous).count() == 1
    assert spark.read.parquet(target).count() == 0


def test_scale_settings_size_partitions_for_the_data():
    from postpulse.session import scale_settings
    small = scale_settings(10 * 1024 ** 2, 8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    big = scale_settings(100 * 1024 ** 4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)


def test_only_bad_lines_keep_their_text(spark):
    # Made-up lines; the second is deliberately broken.
    lines = spark.createDataFrame([('{"id": 1, "tweet": "a"}',), ('{"id": 2',)], "line string")
    parsed = parse_lines(lines).select("good", "line", "post.id").collect()
    assert sorted(map(tuple, parsed), key=str) == [(False, '{"id": 2', None), (True, None, 1)]
