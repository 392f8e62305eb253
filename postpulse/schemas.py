"""Declared schemas of the stored layers and of the published views.

Tables are bags: no column is a key and every column is nullable.  Ids of
posts stay text in the raw, master and sentiment layers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 38 fields of a post record, in the order the collector delivers them.
POST_FIELDS = [
    "id", "conversation_id", "created_at", "date", "timezone", "place", "tweet",
    "language", "hashtags", "cashtags", "user_id", "user_id_str", "username",
    "name", "day", "hour", "link", "urls", "photos", "video", "thumbnail",
    "retweet", "nlikes", "nreplies", "nretweets", "quote_url", "search", "near",
    "geo", "source", "user_rt_id", "user_rt", "retweet_id", "reply_to",
    "retweet_date", "translate", "trans_src", "trans_dest",
]

REPLY_TO = T.ArrayType(T.StructType([
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("id", T.StringType()),
]))

_ARCHIVE_TYPES = {
    "id": T.LongType(), "created_at": T.LongType(), "user_id": T.LongType(),
    "day": T.LongType(), "video": T.LongType(), "nlikes": T.LongType(),
    "nreplies": T.LongType(), "nretweets": T.LongType(), "retweet": T.BooleanType(),
    "hashtags": T.ArrayType(T.StringType()), "cashtags": T.ArrayType(T.StringType()),
    "urls": T.ArrayType(T.StringType()), "photos": T.ArrayType(T.StringType()),
    "reply_to": REPLY_TO,
}

# Post records as archive files deliver them, with native types.
ARCHIVE = T.StructType([
    T.StructField(name, _ARCHIVE_TYPES.get(name, T.StringType())) for name in POST_FIELDS
])

# The raw landing table: every post field as text, plus the search label and
# the ingest date.
RAW_COLUMNS = POST_FIELDS + ["character", "_data_ingest_date"]
RAW = T.StructType(
    [T.StructField(name, T.StringType()) for name in POST_FIELDS + ["character"]]
    + [T.StructField("_data_ingest_date", T.DateType())]
)

MASTER = T.StructType([
    T.StructField("tweet_id", T.StringType()),
    T.StructField("tweet_time", T.TimestampType()),
    T.StructField("tweet_text", T.StringType()),
    T.StructField("tweet_language", T.StringType()),
    T.StructField("tweet_likes", T.LongType()),
    T.StructField("tweet_replies", T.LongType()),
    T.StructField("tweet_retweets", T.LongType()),
    T.StructField("scrap_search_query", T.StringType()),
    T.StructField("scrap_search_character", T.StringType()),
    T.StructField("_data_ingest_date", T.DateType()),
    T.StructField("_data_master_date", T.DateType()),
])
MASTER_COLUMNS = MASTER.fieldNames()

SENTIMENT = T.StructType([
    T.StructField("tweet_id", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("sentiment_magnitude", T.DoubleType()),
    T.StructField("_data_sentiment_date", T.DateType()),
])
SENTIMENT_COLUMNS = SENTIMENT.fieldNames()

# What a scorer returned for a text, and how many posts waited for it then.
TEXT_SCORES = T.StructType([
    T.StructField("tweet_text", T.StringType()),
    T.StructField("tweet_language", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("sentiment_magnitude", T.DoubleType()),
    T.StructField("posts", T.LongType()),
])

PENDING = T.StructType([
    T.StructField("tweet_id", T.StringType()),
    T.StructField("tweet_text", T.StringType()),
    T.StructField("tweet_language", T.StringType()),
    T.StructField("scrap_search_character", T.StringType()),
    T.StructField("tweet_length", T.LongType()),
    T.StructField("part_rank", T.LongType()),
])

AVERAGE_COLUMNS = ["lang_avg_score", "lang_avg_magnitude",
                   "char_avg_score", "char_avg_magnitude"]
ENRICHED_COLUMNS = SENTIMENT_COLUMNS + MASTER_COLUMNS[1:] + AVERAGE_COLUMNS

CATALOG = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("extra", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("character", T.StringType()),
    T.StructField("search_query", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "search_catalog": CATALOG,
    "sentiment_lexicon": LEXICON,
    "search_requests": REQUESTS,
    "post_archive": ARCHIVE,
    "raw_posts": RAW,
    "master_posts": MASTER,
    "post_sentiment": SENTIMENT,
    "text_scores": TEXT_SCORES,
}
