"""Scores that are paid for once: a stored ledger of results by text and language.

The table ``text_scores`` below the tables' root keeps what a scorer returned
for each distinct text and language.  A run looks up the texts that wait for a
score, asks the scorer only for those that the ledger lacks, and then dates and
appends the scores of the posts that hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import pending as pending_ops
from ..operators import scoring as scoring_ops
from ..operators.common import stored
from ..session import fresh_work_dir, table_path
from ..sources.tables import append_table
from .jobs import RUN_DATE, load

TEXT = ["tweet_text", "tweet_language"]
# Most texts whose results a failed run can lose.
TEXTS_AT_ONCE = 1_000_000


def score_backlog(spark: SparkSession, root: str, run_date=RUN_DATE, make_scorer=None,
                  source: str | None = None, texts_at_once: int = TEXTS_AT_ONCE) -> dict:
    """Score every waiting post of the queue's languages and lengths, whatever its rank.

    The lexicon scores unless ``make_scorer`` is given (see
    ``scoring.scorer_column``).  Results reach the ledger after every
    ``texts_at_once`` texts, so a run that fails and is started again pays only
    for the rest.  Within one such portion Spark may repeat a lost task, and
    with it its calls.  Of a post with several texts the smallest counts; rows
    without id are scored, but no score can be appended for them.  Master and
    lexicon may lie in another folder, ``source``."""
    master, sentiment = load(spark, source or root, "master_posts"), load(spark, root, "post_sentiment")
    waiting = stored(pending_ops.backlog(master, sentiment), "backlog")
    texts = waiting.groupBy(TEXT).agg(F.count("tweet_id").alias("posts"))
    unpaid = stored(texts.join(load(spark, root, "text_scores"), TEXT, "left_anti"), "unpaid-texts")
    scored = unpaid.count()
    portions = -(-scored // texts_at_once)
    folder = fresh_work_dir(spark, "text-portions")
    if portions:
        number = F.pmod(F.xxhash64(*TEXT), F.lit(portions)).cast("int")
        (unpaid.withColumn("portion", number).repartitionByRange("portion", *TEXT)
         .write.partitionBy("portion").parquet(folder))
    for portion in range(portions):
        rows = spark.read.schema("tweet_text string, tweet_language string, posts long, portion int").parquet(
            folder).where(F.col("portion") == portion).drop("portion")
        if make_scorer:
            results = scoring_ops.score_with(rows, make_scorer)
        else:
            results = scoring_ops.score_rows(rows, load(spark, source or root, "sentiment_lexicon"), TEXT)
        append_table(results, table_path(root, "text_scores"), schemas.TEXT_SCORES)
    result = F.struct(*TEXT, "sentiment_score", "sentiment_magnitude")
    posts = (waiting.where(F.col("tweet_id").isNotNull()).join(load(spark, root, "text_scores"), TEXT)
             .groupBy("tweet_id").agg(F.min(result).alias("_r")).select("tweet_id", "_r.*"))
    rows = stored(scoring_ops.to_sentiment_rows(posts, run_date), "backlog-scores")
    added = rows.count()
    if added:
        append_table(rows, table_path(root, "post_sentiment"), schemas.SENTIMENT, "_data_sentiment_date")
    return {"texts_scored": scored, "posts_scored": added}


def score_texts_once(spark: SparkSession, root: str, make_scorer=None) -> DataFrame:
    """The ledger after scoring the whole backlog, on a copy of the sentiment table."""
    tables = fresh_work_dir(spark, "ledger")
    load(spark, root, "post_sentiment").write.parquet(table_path(tables, "post_sentiment"))
    score_backlog(spark, tables, make_scorer=make_scorer, source=root)
    return load(spark, tables, "text_scores")
