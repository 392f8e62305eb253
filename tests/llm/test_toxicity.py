"""The toxicity network: gradients, held-out accuracy and odd texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from postpulse.llm import recurrent, toxicity


def test_gradients_match_differences():
    rng = np.random.Generator(np.random.PCG64(0))
    weights = {k: v.astype(float) for k, v in recurrent.start_weights(3, hidden=4).items()}
    tokens = rng.normal(size=(30, 3))
    windows = np.array([[0, 1, 2, 3, 4], [7, 8, -1, -1, -1], [20, 21, 22, 23, -1]])
    target, importance = np.array([1, 0, 1]), np.array([1.0, 2.0, 0.5])
    _, grads = recurrent.gradients(weights, tokens, windows, target, importance)
    for name, value in weights.items():
        for at in list(np.ndindex(value.shape))[:5]:
            value[at] += 1e-5
            up = recurrent.gradients(weights, tokens, windows, target, importance)[0]
            value[at] -= 2e-5
            down = recurrent.gradients(weights, tokens, windows, target, importance)[0]
            value[at] += 1e-5
            assert abs((up - down) / 2e-5 - grads[name][at]) < 1e-6, name


def invented_texts(n, seed):
    """Made-up words; 'toxic' texts hold forms of three invented stems somewhere."""
    rng = random.Random(seed)
    plain = ["".join(rng.choice("abcdeionst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    texts, labels = [], []
    for i in range(n):
        words = [rng.choice(plain) for _ in range(rng.randint(5, 200))]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["grumvok", "zwulfit", "krattel"]) + rng.choice(["", "er", "isch", "ung"])
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, np.array(labels)


def test_held_out_accuracy_and_whole_texts():
    texts, labels = invented_texts(600, 1)
    model = toxicity.fit(texts, labels)
    # Other plain words than in training; the stems appear in new forms as well.
    texts, labels = invented_texts(300, 2)
    found = model.scores(texts) >= toxicity.THRESHOLD
    assert (found == labels).mean() > 0.95
    clean = " ".join("son into base" for _ in range(20000))
    scores = model.scores([clean, clean + " grumvoker krattel zwulfit", None, "", " \n", "son"])
    assert scores[0] < toxicity.THRESHOLD <= scores[1]
    assert scores[2] == scores[3] == scores[4] == 0 and 0 <= scores[5] < toxicity.THRESHOLD


def test_jobs_over_tables(spark):
    texts, labels = invented_texts(300, 3)
    docs = spark.createDataFrame([*((i, t, "x") for i, t in enumerate(texts)), (None, None, "x"), (7, "", None)],
                                 "doc_id long, text string, score string")
    known = spark.createDataFrame([(i, int(y)) for i, y in enumerate(labels)] + [(None, 1), (5, None), (0, 1)],
                                  "doc_id long, toxic int")
    model = toxicity.train(docs, known)
    assert toxicity.score_documents(docs, model).count() == 302
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and 230 <= kept.count() <= 250
    empty = toxicity.train(docs.limit(0), known)
    assert empty is None and toxicity.drop_toxic(docs, empty).count() == 302


def test_cut_follows_the_full_share_of_labels(spark):
    # Made-up texts: half of the toxic ones hold the same single stem as half of the clean ones.
    texts, labels = invented_texts(1500, 4)
    plain = [t for t, y in zip(texts, labels) if not y]
    labels = [i % 5 == 0 for i in range(len(plain))]
    texts = [t + (" grumvok zwulfit krattel" if i % 10 == 0 else " grumvok" if y or i % 2 else "")
             for i, (t, y) in enumerate(zip(plain, labels))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([(i, int(y)) for i, y in enumerate(labels)], "doc_id long, toxic int")
    rows = {1: 120, 0: 60}
    seen = known.where(~toxicity.held_out("doc_id"))
    drawn = [seen.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for y, n in rows.items()]
    # The same rows train both models; only the number of clean labels behind them differs.
    few, all_ = toxicity.train(docs, drawn[0].union(drawn[1]), rows), toxicity.train(docs, known, rows)
    assert all_.cut > few.cut


def test_weighted_cut_equals_the_cut_of_repeated_rows():
    score, toxic = np.array([5.0, 4, 3, 2, 1, 0]), np.array([1, 0, 1, 0, 1, 0])
    again = np.repeat(np.arange(6), np.where(toxic, 1, 9))
    assert toxicity._cut(score, toxic, np.array([9.0, 1])) == toxicity._cut(score[again], toxic[again], np.ones(2)) == 4.5
    assert toxicity._cut(score, toxic, np.ones(2)) == 0.5
