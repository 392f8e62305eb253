"""Search catalog, search requests and keyword matching of posts.

Matching is an equi-join on words: each post's distinct tokens are joined to
the words of the searches, and a (post, search) pair matches when every clause
of the search got a hit.  No pair of post and search is formed unless they
share a word, so the work grows with the posts, not with posts x searches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import (day_end, day_start, is_real_datetime,
                               is_real_day, parse_datetime, previous_day_text)
from ..functions.searchquery import clauses, is_supported
from ..functions.text import word_tokens
from .common import bounded_broadcast


def latest_catalog(catalog: DataFrame) -> DataFrame:
    """One line per exact name: the one with the highest line number wins.

    Returns (name, query, line_no, supported)."""
    last = catalog.groupBy("name").agg(F.max(F.struct("line_no", "query")).alias("last"))
    return last.select(
        "name",
        F.col("last.query").alias("query"),
        F.col("last.line_no").alias("line_no"),
        is_supported(F.col("last.query")).alias("supported"),
    )


def catalog_searches(catalog: DataFrame) -> DataFrame:
    """The searches to run: (name, query) of each name's last line, supported only."""
    return latest_catalog(catalog).where("supported").select("name", "query")


def daily_requests(catalog: DataFrame, run_date) -> DataFrame:
    """One request per catalog name for the day before ``run_date``, in UTC."""
    latest = latest_catalog(catalog)
    day = previous_day_text(run_date)
    error = (F.when(F.col("name").isNull(), "missing character")
             .when(F.col("query").isNull(), "missing search_query")
             .when(~F.col("supported"), "unsupported query"))
    return latest.select(
        F.col("name").alias("character"),
        F.col("query").alias("search_query"),
        day.alias("date"),
        day_start(day).alias("since"),
        day_end(day).alias("until"),
        error.alias("error"),
    )


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def check_requests(requests: DataFrame) -> DataFrame:
    """Add valid, error, since and until to logged search requests.

    The first failure wins: a missing label or query (only presence is tested),
    a day given together with a bound, unsupported query syntax, then a date
    or bound that is not a real day or time.  A valid request with a day
    covers it from 00:00:00 to 23:59:59; otherwise the given bounds apply and
    an absent bound is open.
    """
    bad_date = ((_present("date") & ~is_real_day("date"))
                | (_present("start_date") & ~is_real_datetime("start_date"))
                | (_present("end_date") & ~is_real_datetime("end_date")))
    error = (F.when(F.col("character").isNull(), "missing character")
             .when(F.col("search_query").isNull(), "missing search_query")
             .when(_present("date") & _present("start_date"), "date with start_date")
             .when(_present("date") & _present("end_date"), "date with end_date")
             .when(~is_supported("search_query"), "unsupported query")
             .when(bad_date, "bad date"))
    checked = requests.withColumn("error", error).withColumn("valid", F.col("error").isNull())
    valid = F.col("valid")
    since = F.when(valid, F.when(_present("date"), day_start("date"))
                   .when(_present("start_date"), parse_datetime("start_date")))
    until = F.when(valid, F.when(_present("date"), day_end("date"))
                   .when(_present("end_date"), parse_datetime("end_date")))
    return checked.withColumn("since", since).withColumn("until", until)


def validate_requests(requests: DataFrame) -> DataFrame:
    """(request_id, valid, error, since, until) for every logged request."""
    return check_requests(requests).select("request_id", "valid", "error", "since", "until")


def query_words(queries: DataFrame, query_col: str = "query") -> DataFrame:
    """(query, n_clauses, clause_no, word) for every distinct supported query."""
    q = (queries.select(F.col(query_col).alias("query")).distinct()
         .where(is_supported("query"))
         .withColumn("_clauses", clauses("query")))
    exploded = q.select("query", F.size("_clauses").alias("n_clauses"),
                        F.posexplode("_clauses").alias("clause_no", "_words"))
    return (exploded.select("query", "n_clauses", "clause_no", F.explode("_words").alias("word"))
            .distinct())


def match_queries(posts: DataFrame, key_cols: list[str], text_col: str,
                  words: DataFrame) -> DataFrame:
    """(key_cols..., query) for every post row and query it satisfies.

    ``key_cols`` identify a text: rows with equal keys must have equal text.
    """
    tokens = posts.select(*key_cols, F.explode(F.array_distinct(word_tokens(text_col))).alias("word"))
    hits = tokens.join(bounded_broadcast(words), "word")
    # The set of clauses hit is bounded by the clauses of one query, and a
    # set aggregate is partial before its shuffle, unlike a distinct count.
    per_query = hits.groupBy(*key_cols, "query", "n_clauses").agg(
        F.size(F.collect_set("clause_no")).alias("_hit_clauses"))
    return per_query.where(F.col("_hit_clauses") == F.col("n_clauses")).select(*key_cols, "query")


def within_bounds(t: Column, since: Column, until: Column) -> Column:
    """since <= t < until + 1 second; an absent bound is open."""
    return ((since.isNull() | (t >= since))
            & (until.isNull() | (t < until + F.expr("INTERVAL 1 SECOND"))))


def newest_first() -> list[Column]:
    """Newest post first; ties by smaller id, then larger counters."""
    return [F.col("created_at").desc_nulls_last(), F.col("id").asc_nulls_last(),
            F.col("nlikes").desc_nulls_last(), F.col("nreplies").desc_nulls_last(),
            F.col("nretweets").desc_nulls_last()]
