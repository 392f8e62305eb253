"""Models trained on the stored data with Spark ML.

Features are built with built-in column functions (word tokens and
character trigrams) and hashed into a fixed-width vector, so feature
extraction stays in the JVM and its size does not grow with the vocabulary.
Held-out rows are chosen by a hash of the post id, independent of the text.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import word_tokens
from .common import text_key
from .pending import QUEUE_LANGUAGES

# Language codes the identifier can assign.
KNOWN_LANGUAGES = ("en", "es", "pt", "fr", "de", "ja", "in", "tl", "it")
FEATURES = 1 << 18


def held_out(id_col: str = "tweet_id", folds: int = 5) -> Column:
    """True for about one id in ``folds``, chosen by a hash of the id alone."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit("held-out")), F.lit(folds)) == 0


def text_features(text: str = "tweet_text", extra: Column | None = None) -> Column:
    """Words and character trigrams of the lower-cased text, as one array."""
    padded = F.concat(F.lit(" "), F.lower(F.col(text)), F.lit(" "))
    n = F.greatest(F.length(padded) - 2, F.lit(1))
    grams = F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(F.lit("#"), F.substring(padded, i, 3)))
    parts = [word_tokens(F.col(text)), grams]
    if extra is not None:
        parts.append(F.array(extra))
    return F.concat(*parts)


def _distinct_posts(master: DataFrame) -> DataFrame:
    h1, h2 = text_key("tweet_text")
    return (master.select("tweet_id", "tweet_text", "tweet_language", h1.alias("_h1"), h2.alias("_h2"))
            .groupBy("tweet_id", "tweet_language", "_h1", "_h2")
            .agg(F.first("tweet_text").alias("tweet_text")).drop("_h1", "_h2"))


def training_rows_for_language(master: DataFrame, languages=KNOWN_LANGUAGES) -> DataFrame:
    """Distinct posts with a known language and non-empty text."""
    return _distinct_posts(master.where(F.col("tweet_language").isin(list(languages))
                                        & (F.length("tweet_text") > 0)))


def train_language_id(master: DataFrame, languages=KNOWN_LANGUAGES) -> tuple[PipelineModel, DataFrame]:
    """Fit a multinomial naive Bayes language identifier.

    Returns the model fitted on the training ids and the held-out rows with
    their predictions, for the accuracy report."""
    posts = training_rows_for_language(master, languages)
    data = posts.withColumn("features_raw", text_features()).withColumn("_held", held_out())
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="tweet_language", outputCol="label"),
        HashingTF(inputCol="features_raw", outputCol="features", numFeatures=FEATURES),
        NaiveBayes(modelType="multinomial", smoothing=0.1),
    ])
    model = pipeline.fit(data.where(~F.col("_held")))
    return model, model.transform(data.where("_held"))


def language_accuracy(held: DataFrame, model: PipelineModel) -> DataFrame:
    """(tweet_language, posts, correct, accuracy) on held-out rows."""
    labels = model.stages[0].labels
    named = IndexToString(inputCol="prediction", outputCol="predicted_language", labels=labels).transform(held)
    g = named.groupBy("tweet_language").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("predicted_language") == F.col("tweet_language")).alias("correct"))
    return g.withColumn("accuracy", F.col("correct") / F.col("posts"))


def identify_languages(master: DataFrame, model: PipelineModel | None) -> DataFrame:
    """(tweet_id, tweet_text, predicted_language, confidence) for posts
    marked undetermined ('und') with non-empty text."""
    und = (master.where((F.col("tweet_language") == "und") & (F.length("tweet_text") > 0))
           .select("tweet_id", "tweet_text").distinct())
    if model is None:
        return und.select("tweet_id", "tweet_text", F.lit(None).cast("string").alias("predicted_language"),
                          F.lit(None).cast("double").alias("confidence")).limit(0)
    scored = model.transform(und.withColumn("features_raw", text_features()))
    labels = model.stages[0].labels
    named = IndexToString(inputCol="prediction", outputCol="predicted_language", labels=labels).transform(scored)
    return named.select("tweet_id", "tweet_text", "predicted_language",
                        F.array_max(vector_to_array("probability")).alias("confidence"))


def sentiment_training_rows(master: DataFrame, sentiment: DataFrame) -> DataFrame:
    """One row per scored id: its mean stored score and its smallest
    (text, language) in master; ids whose mean is 0 carry no sign."""
    labels = (sentiment.where(F.col("tweet_id").isNotNull()).groupBy("tweet_id")
              .agg(F.avg("sentiment_score").alias("mean_score")))
    posts = one_post_per_id(master)
    return posts.join(labels, "tweet_id")


def labelled_rows(master: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Scored ids whose mean score has a sign, with their text."""
    return sentiment_training_rows(master, sentiment).where(F.col("mean_score") != 0)


def one_post_per_id(master: DataFrame) -> DataFrame:
    first = (master.where(F.col("tweet_id").isNotNull() & F.col("tweet_text").isNotNull())
             .groupBy("tweet_id").agg(F.min(F.struct("tweet_text", "tweet_language")).alias("_p")))
    return first.select("tweet_id", "_p.tweet_text", "_p.tweet_language")


def train_sentiment(master: DataFrame, sentiment: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit a logistic regression of the score's sign on the text's words.

    Word counts alone held out better than adding character trigrams,
    word pairs or language-tagged words on the stored scores.

    Returns the model and the held-out labelled rows with predictions."""
    rows = (labelled_rows(master, sentiment)
            .withColumn("label", (F.col("mean_score") > 0).cast("double"))
            .withColumn("features_raw", word_tokens("tweet_text"))
            .withColumn("_held", held_out()))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="features_raw", outputCol="features", numFeatures=FEATURES),
        LogisticRegression(maxIter=100, regParam=0.1),
    ])
    model = pipeline.fit(rows.where(~F.col("_held")))
    return model, model.transform(rows.where("_held"))


def predicted_score(probability: str = "probability") -> Column:
    """Map P(positive) to a score in [-1, 1]."""
    return vector_to_array(F.col(probability))[1] * 2 - 1


def sign_accuracy(held: DataFrame) -> dict:
    """Held-out sign accuracy of the model and of predicting the majority sign."""
    r = held.agg(F.count(F.lit(1)).alias("n"),
                 F.count_if((predicted_score() > 0) == (F.col("label") == 1.0)).alias("correct"),
                 F.sum("label").alias("positive")).first()
    n = r["n"] or 0
    majority = max(r["positive"] or 0, n - (r["positive"] or 0))
    return {"held_out": n, "accuracy": (r["correct"] / n) if n else None,
            "majority_accuracy": (majority / n) if n else None}


def predict_unscored(master: DataFrame, sentiment: DataFrame, model: PipelineModel,
                     languages=QUEUE_LANGUAGES) -> DataFrame:
    """(tweet_id, predicted_score, predicted_label) for posts never scored."""
    posts = (one_post_per_id(master.where(F.col("tweet_language").isin(list(languages))))
             .join(sentiment.select("tweet_id"), "tweet_id", "left_anti"))
    feats = posts.withColumn("features_raw", word_tokens("tweet_text"))
    scored = model.transform(feats).withColumn("predicted_score", predicted_score())
    return scored.select("tweet_id", "predicted_score",
                         F.when(F.col("predicted_score") > 0, "positive").otherwise("negative").alias("predicted_label"))
