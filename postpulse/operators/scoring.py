"""Sentiment scoring on the executors.

The built-in scorer is a per-language lexicon: a post's score is the mean
weight of its word tokens found in the lexicon of its language, and its
magnitude the mean absolute weight; a post without a match scores (0, 0).
Tokens are exploded next to a small key, joined to the size-checked lexicon
by hash, and folded back by a partial aggregation, so a post's text is never
copied per token and the work stays in the JVM.

A scorer of the user's own runs as an Arrow-batched pandas UDF, built once
per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import as_date
from ..functions.text import trim_white_space, word_tokens
from .common import bounded_broadcast


def prepare_lexicon(lexicon: DataFrame) -> DataFrame:
    """(language, term, weight): terms trimmed and lower-cased, NULL weights
    dropped, and a (language, term) listed several times given its mean weight."""
    return (lexicon.where(F.col("weight").isNotNull())
            .select("language", F.lower(trim_white_space("term")).alias("term"), "weight")
            .groupBy("language", "term").agg(F.avg("weight").alias("weight")))


def lexicon_scores(posts: DataFrame, lexicon: DataFrame, key_cols: list[str],
                   text_col: str = "tweet_text", lang_col: str = "tweet_language",
                   carry: list[str] = ()) -> DataFrame:
    """(key_cols..., carry..., sentiment_score, sentiment_magnitude, matched_terms).

    ``key_cols`` must identify the rows of ``posts``; ``carry`` columns are
    passed through.  Every occurrence of a token equal to a term of the row's
    language counts.  When ``posts`` is already partitioned by ``key_cols``
    (for instance by the aggregate that made it distinct), the fold back
    needs no shuffle at all.
    """
    lex = bounded_broadcast(prepare_lexicon(lexicon).select(
        F.col("language").alias("_lex_language"), F.col("term").alias("_token"), "weight"))
    passed = [c for c in dict.fromkeys([lang_col, *carry]) if c not in key_cols]
    tokens = posts.select(*key_cols, *passed, F.explode_outer(word_tokens(text_col)).alias("_token"))
    joined = tokens.join(
        lex, (tokens[lang_col] == lex["_lex_language"]) & (tokens["_token"] == lex["_token"]),
        "left")
    kept = [c for c in passed if c in carry]
    return joined.groupBy(*[tokens[c] for c in key_cols]).agg(
        *[F.first(tokens[c]).alias(c) for c in kept],
        F.coalesce(F.avg("weight"), F.lit(0.0)).alias("sentiment_score"),
        F.coalesce(F.avg(F.abs("weight")), F.lit(0.0)).alias("sentiment_magnitude"),
        F.count("weight").alias("matched_terms"),
    )


def score_rows(rows: DataFrame, lexicon: DataFrame, key_cols: list[str],
               text_col: str = "tweet_text", lang_col: str = "tweet_language") -> DataFrame:
    """``rows`` with the lexicon score columns added; ``key_cols`` identify
    rows, and the other columns are carried through the fold."""
    carry = [c for c in rows.columns if c not in key_cols]
    scored = lexicon_scores(rows, lexicon, key_cols, text_col, lang_col, carry=carry)
    return scored.select(*rows.columns, "sentiment_score", "sentiment_magnitude", "matched_terms")


def to_sentiment_rows(scored: DataFrame, run_date) -> DataFrame:
    """The 4 stored sentiment columns, dated ``run_date``."""
    return scored.select("tweet_id", "sentiment_score", "sentiment_magnitude",
                         as_date(run_date).alias("_data_sentiment_date"))


SCORE_STRUCT = T.StructType([
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("sentiment_magnitude", T.DoubleType()),
])

Scorer = Callable[[str | None, str | None], tuple[float, float]]


def scorer_column(make_scorer: Callable[[], Scorer], text: Column, language: Column) -> Column:
    """A struct column (sentiment_score, sentiment_magnitude) computed by a
    scorer of the user's own, run in Arrow batches on the executors.

    ``make_scorer`` is called once per task and returns a function of
    (text, language) giving (score, magnitude).  Spark may rerun a task, so a
    metered scorer can be called more often than there are rows; the result
    is marked non-deterministic and should be written before it is reused.
    """
    def batches(it: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        score = make_scorer()
        for texts, langs in it:
            out = [score(t, lang) for t, lang in zip(texts, langs)]
            yield pd.DataFrame(out, columns=["sentiment_score", "sentiment_magnitude"],
                               dtype="float64")

    udf = F.pandas_udf(batches, SCORE_STRUCT).asNondeterministic()
    return udf(text, language)


def score_with(rows: DataFrame, make_scorer: Callable[[], Scorer],
               text_col: str = "tweet_text", lang_col: str = "tweet_language") -> DataFrame:
    """``rows`` with sentiment_score and sentiment_magnitude from a user scorer."""
    scored = rows.withColumn("_score", scorer_column(make_scorer, F.col(text_col), F.col(lang_col)))
    return scored.select(rows["*"], F.col("_score.sentiment_score").alias("sentiment_score"),
                         F.col("_score.sentiment_magnitude").alias("sentiment_magnitude"))


def posts_to_rescore(sentiment: DataFrame, master: DataFrame) -> DataFrame:
    """(tweet_id, tweet_text, tweet_language) of every post that holds a stored
    score and a text in master; of differing texts the smallest counts."""
    texts = (master.where(F.col("tweet_text").isNotNull())
             .join(sentiment.select("tweet_id"), "tweet_id", "left_semi")
             .groupBy("tweet_id").agg(F.min(F.struct("tweet_text", "tweet_language")).alias("_p")))
    return texts.select("tweet_id", "_p.tweet_text", "_p.tweet_language")


def word_polarity_scorer(positive, negative) -> Callable[[], Scorer]:
    """A small example scorer: (positive - negative) / matched words as the
    score and matched words / all words as the magnitude."""
    import re

    pos, neg = frozenset(positive), frozenset(negative)
    word = re.compile(r"[^\W]+")

    def make():
        def score(text, _language):
            words = [w.lower() for w in word.findall(text or "")]
            p = sum(w in pos for w in words)
            n = sum(w in neg for w in words)
            if p + n == 0:
                return 0.0, 0.0
            return (p - n) / (p + n), (p + n) / len(words)
        return score
    return make
