"""Permanent views: the scoring queue and the enriched scores, by name.

Spark keeps a permanent view as SQL text in its catalog and plans it anew each
time that it is read, so every session sees the tables' newest rows.  How long
views last is up to the catalog: a Hive metastore keeps them for good, the
in-memory catalog as long as the application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import pending as pending_ops
from ..session import fresh_work_dir, prepare, table_path
from ..sources.tables import PARTITION_COLUMNS, holds_rows_or_schema
from .jobs import load
from .runs import score_budget

TABLES = """
WITH posts AS (SELECT {master_columns} FROM parquet.`{master}`),
scores AS (SELECT {sentiment_columns} FROM parquet.`{sentiment}`)"""

PENDING_QUEUE = TABLES + """
SELECT tweet_id, tweet_text, tweet_language, scrap_search_character, tweet_length,
       CAST(length_rank AS BIGINT) AS part_rank
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY tweet_language, scrap_search_character
        ORDER BY tweet_length DESC NULLS LAST, tweet_id ASC NULLS LAST, tweet_text ASC NULLS LAST) AS length_rank
    FROM (
        SELECT tweet_id, tweet_text, tweet_language, scrap_search_character,
               CAST(char_length(tweet_text) AS BIGINT) AS tweet_length
        FROM (SELECT DISTINCT * FROM posts) LEFT ANTI JOIN scores USING (tweet_id)))
WHERE length_rank <= {posts_per_group} AND tweet_language IN ({languages}) AND tweet_length < {max_length}
ORDER BY part_rank DESC, tweet_language ASC NULLS LAST, scrap_search_character ASC NULLS LAST"""

ENRICHED = TABLES + """,
pairs AS (SELECT * FROM scores LEFT JOIN posts USING (tweet_id)),
languages AS (
    SELECT tweet_language, avg(sentiment_score) AS lang_avg_score, avg(sentiment_magnitude) AS lang_avg_magnitude
    FROM pairs WHERE sentiment_score <> 0 GROUP BY tweet_language),
topics AS (
    SELECT scrap_search_character, avg(sentiment_score) AS char_avg_score,
           avg(sentiment_magnitude) AS char_avg_magnitude
    FROM pairs WHERE sentiment_score <> 0 GROUP BY scrap_search_character)
SELECT {enriched_columns}
FROM pairs LEFT JOIN languages USING (tweet_language) LEFT JOIN topics USING (scrap_search_character)"""

VIEWS = {"v_tweets_data_pending_sentiment": PENDING_QUEUE, "v_sentiment_enriched": ENRICHED}


def publish_views(spark: SparkSession, root: str) -> list[str]:
    """Create or replace the permanent views over the tables below ``root``, in
    the session's current database.  Returns their names.

    A table without any file gets an empty one, from which Spark reads the columns."""
    prepare(spark)
    for name in ("master_posts", "post_sentiment"):
        path, date = table_path(root, name), PARTITION_COLUMNS[name]
        if not holds_rows_or_schema(spark, path):
            spark.createDataFrame([], schemas.TABLE_SCHEMAS[name]).drop(date).write.mode("append").parquet(
                f"{path}/{date}=__HIVE_DEFAULT_PARTITION__")

    def typed(schema) -> str:
        return ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields)

    def quoted(name: str) -> str:
        return table_path(root, name).replace("`", "``")

    for view, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS " + query.format(
            master=quoted("master_posts"), sentiment=quoted("post_sentiment"),
            master_columns=typed(schemas.MASTER), sentiment_columns=typed(schemas.SENTIMENT),
            enriched_columns=", ".join(schemas.ENRICHED_COLUMNS), posts_per_group=pending_ops.POSTS_PER_GROUP,
            languages=", ".join(f"'{code}'" for code in pending_ops.QUEUE_LANGUAGES),
            max_length=pending_ops.MAX_TEXT_LENGTH))
    return list(VIEWS)


def publish_layer_views(spark: SparkSession, root: str) -> DataFrame:
    """(view_name, rows_before, rows_after): what another session counts in each
    view before and after one budget of scores, on copies of the tables."""
    tables = fresh_work_dir(spark, "views")
    for name in ("master_posts", "post_sentiment"):
        load(spark, root, name).write.parquet(table_path(tables, name))
    names, reader = publish_views(spark, tables), spark.newSession()
    before = [reader.table(name).count() for name in names]
    score_budget(spark, tables, source=root)
    after = [reader.table(name).count() for name in names]
    return spark.createDataFrame(list(zip(names, before, after)), "view_name string, rows_before long, rows_after long")
