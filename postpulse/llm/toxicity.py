"""Toxicity scores for whole texts from a recurrent network over windows.

Every word enters as what labelled texts say about it (word input) and about
the five-byte pieces inside it (character input), so inflected and unseen forms
of an abusive stem count too.  A bidirectional gated recurrent network with
attention pooling reads all overlapping windows; a text is as toxic as its
worst window.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import from_texts, keep_texts
from .recurrent import Adam, gradients, score_windows, start_weights
from .words import Words, slices

WINDOW = 32
STRIDE = 16
PIECE = 5
BITS = 18
THRESHOLD = 0.3
# Most labelled rows of each label that training reads, drawn by a hash of doc_id.
FIT_ROWS = {1: 3000, 0: 5000}
EPOCHS = 12
WINDOWS_AT_ONCE = 2048


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word, of each piece, and the number of pieces of each word."""
    shift = np.uint64(64 - BITS)
    length = words.end - words.start
    pieces = np.maximum(length - PIECE + 1, 0)
    ends = np.cumsum(pieces)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.start - (ends - pieces), pieces)
    return ((words.codes >> shift).astype(np.int64), (words.spans(at, at + PIECE) >> shift).astype(np.int64), pieces)


def _inputs(tables: np.ndarray, word: np.ndarray, piece: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Token inputs: evidence of the word, and the largest and mean of its pieces.

    A last row of zeros stands for padding."""
    out = np.zeros((len(word) + 1, 3), dtype=np.float32)
    out[:-1, 0] = tables[0][word]
    having = np.flatnonzero(pieces)
    if len(having):
        evidence = tables[1][piece]
        begin = (np.cumsum(pieces) - pieces)[having]
        out[having, 1] = np.maximum.reduceat(evidence, begin)
        out[having, 2] = np.add.reduceat(evidence, begin) / pieces[having]
    return out


def _document_frequencies(texts: list[str], toxic: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """Texts holding each bucket, by fold, label and kind (word or piece)."""
    counts = np.zeros((2, 2, 2, 2**BITS), dtype=np.float32)
    for begin, stop in slices(texts):
        words = Words(texts[begin:stop])
        word, piece, pieces = _buckets(words)
        starts = np.concatenate([[0], np.cumsum(pieces)])[words.first]
        for i in range(stop - begin):
            own = counts[fold[begin + i], toxic[begin + i]]
            own[0][np.unique(word[words.first[i]:words.first[i + 1]])] += 1
            own[1][np.unique(piece[starts[i]:starts[i + 1]])] += 1
    return counts


def _evidence(counts: np.ndarray, texts: np.ndarray, prior: float = 4.0) -> np.ndarray:
    """Log ratio of the share of toxic texts and of clean texts that hold a
    bucket, drawn to 0 where few texts hold it."""
    share = texts / texts.sum()
    ratio = [(counts[label] + prior * share[label]) / (texts[label] + prior * share[label]) for label in (0, 1)]
    return np.log(ratio[1] / ratio[0]).astype(np.float32)


class Model:
    """Evidence tables, network weights and the log-odds that stand for THRESHOLD."""

    def __init__(self, tables: np.ndarray, weights: dict[str, np.ndarray], cut: float):
        self.tables, self.weights, self.cut = tables, weights, cut

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability per text; 0 for a text without words."""
        out = np.zeros(len(texts))
        for begin, stop in slices(texts):
            words = Words(texts[begin:stop])
            tokens = _inputs(self.tables, *_buckets(words))
            worst = worst_windows(self.weights, tokens, words.first)[0]
            margin = worst - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
            out[begin:stop] = np.where(np.isneginf(worst), 0, 1 / (1 + np.exp(-np.clip(margin, -60, 60))))
        return out


def worst_windows(weights: dict, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest log-odds of each text's windows, and the first token of that window.

    Texts are padded to whole blocks of STRIDE tokens, two at least; a window
    is a block and the next one of the same text."""
    length = np.diff(first)
    blocks = np.where(length > 0, np.maximum(2, -(-length // STRIDE)), 0)
    ends = np.cumsum(blocks)
    total = int(ends[-1]) if len(ends) else 0
    best, where = np.full(len(length), -np.inf), first[:-1].copy()
    if not total:
        return best, where
    place = np.arange(first[-1]) + np.repeat((ends - blocks) * STRIDE - first[:-1], length)
    laid = np.zeros((total * STRIDE, tokens.shape[1]), dtype=np.float32)
    laid[place] = tokens[:first[-1]]
    padding = np.ones(total * STRIDE, dtype=np.float32)
    padding[place] = 0
    laid = laid.reshape(total, STRIDE, -1).transpose(1, 2, 0)
    padding = padding.reshape(total, STRIDE).T
    scores = np.concatenate([
        score_windows(weights, np.ascontiguousarray(laid[:, :, i:i + WINDOWS_AT_ONCE + 1]),
                      np.ascontiguousarray(padding[:, i:i + WINDOWS_AT_ONCE + 1]))
        for i in range(0, total - 1, WINDOWS_AT_ONCE)])
    text = np.repeat(np.arange(len(length)), blocks)
    own = np.flatnonzero(text[1:] == text[:-1])
    order = own[np.lexsort((-own, scores[own], text[own]))]
    last = order[np.append(text[order][1:] != text[order][:-1], True)]
    best[text[last]] = scores[last]
    where[text[last]] += (last - (ends - blocks)[text[last]]) * STRIDE
    return best, where


def fit(texts: list[str], toxic: np.ndarray, seed: int = 3, stands: tuple[float, float] = (1, 1)) -> Model | None:
    """Train on labelled texts; None when a label is missing.

    A clean and a toxic text count as ``stands`` texts each where the cut between
    them is set, so that it follows the shares of the labels before any draw.

    The evidence a training text sees comes from the other half of the texts,
    as an unlabelled text would see it."""
    toxic = np.asarray(toxic, dtype=np.int64)
    if len(set(toxic.tolist())) < 2:
        return None
    rng = np.random.Generator(np.random.PCG64(seed))
    fold = np.zeros(len(texts), dtype=np.int64)
    for label in (0, 1):
        own = np.flatnonzero(toxic == label)
        fold[rng.permutation(own)] = np.arange(len(own)) % 2
    counts = _document_frequencies(texts, toxic, fold)
    shown = np.array([[((fold == f) & (toxic == y)).sum() for y in (0, 1)] for f in (0, 1)], dtype=float)
    halves = [_evidence(counts[1 - f], np.maximum(shown[1 - f], 1)) for f in (0, 1)]

    parts, lengths = [], []
    for begin, stop in slices(texts):
        words = Words(texts[begin:stop])
        both = np.stack([_inputs(t, *_buckets(words))[:-1] for t in halves])
        length = np.diff(words.first)
        parts.append(both[np.repeat(fold[begin:stop], length), np.arange(len(words.start))])
        lengths.append(length)
    tokens = np.concatenate([*parts, np.zeros((1, 3), dtype=np.float32)])
    first = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])

    weights = start_weights(3)
    steps = Adam(weights)
    filled = np.flatnonzero(np.diff(first))
    # At first the worst window is the one with the most evidence in its words.
    simple = np.maximum(tokens[:, :2], 0).sum(axis=1)
    length = np.diff(first)
    number = np.where(length > 0, np.maximum(0, -(-(length - WINDOW) // STRIDE)) + 1, 0)
    text = np.repeat(np.arange(len(length)), number)
    begin = first[text] + (np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)) * STRIDE
    sums = np.concatenate([[0], np.cumsum(simple, dtype=float)])
    held = sums[np.minimum(begin + WINDOW, first[text + 1])] - sums[begin]
    order = np.lexsort((held, text))
    worst = np.zeros(len(texts), dtype=np.int64)
    worst[text[order]] = begin[order]
    importance = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum())) * len(texts)
    for epoch in range(EPOCHS):
        if epoch in (EPOCHS // 3, 2 * EPOCHS // 3):
            worst = worst_windows(weights, tokens, first)[1]
        clean = filled[toxic[filled] == 0]
        other = first[clean] + (rng.random(len(clean)) * np.maximum(1, length[clean] - WINDOW + 1)).astype(np.int64)
        begin = np.concatenate([worst[filled], other])
        owner = np.concatenate([filled, clean])
        order = rng.permutation(len(begin))
        for i in range(0, len(order), 128):
            pick = order[i:i + 128]
            windows = begin[pick][:, None] + np.arange(WINDOW)
            windows[windows >= first[owner[pick] + 1][:, None]] = -1
            steps.step(gradients(weights, tokens, windows, toxic[owner[pick]], importance[owner[pick]])[1])

    best = worst_windows(weights, tokens, first)[0]
    return Model(_evidence(counts.sum(axis=0), np.maximum(shown.sum(axis=0), 1)), weights,
                 _cut(best[filled], toxic[filled], np.array(stands, dtype=float)))


def _cut(score: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The log-odds with the best balance of precision and recall, where a row
    stands for ``weight`` rows of its label."""
    order = np.argsort(-score, kind="stable")
    stands = weight[toxic[order]]
    found = np.cumsum(stands * toxic[order])
    quality = 2 * found / (np.cumsum(stands) + found[-1])
    at = int(quality.argmax())
    after = score[order[min(at + 1, len(order) - 1)]]
    return float((score[order[at]] + after) / 2)


def held_out(doc_id) -> F.Column:
    """Rows that training never sees: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, fit_rows: dict[int, int] | None = None) -> Model | None:
    """Fit a model on labelled documents outside the held-out quarter.

    Reads at most ``fit_rows`` documents of each label, drawn by a hash of
    doc_id; the cut is set as if all were read.  A document labelled twice is
    toxic if one label says so."""
    fit_rows = fit_rows or FIT_ROWS
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out("doc_id"))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
             for label, rows in fit_rows.items()]
    full = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    stands = tuple(max(1.0, full.get(label, 0) / fit_rows[label]) for label in (0, 1))
    sample = drawn[0].union(drawn[1])
    rows = (documents.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "text", "toxic"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drawn = pd.concat([pd.DataFrame(columns=["doc_id", "text", "toxic"]), *batches]).sort_values(["doc_id", "text"])
        yield pd.DataFrame({"model": [pickle.dumps(fit(drawn["text"].tolist(), drawn["toxic"].to_numpy(), stands=stands))]})
    # The bounded sample meets in one task; only the small model comes back.
    fitted = rows.repartition(1).mapInPandas(run, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else None


def _scorer(documents: DataFrame, model: Model | None):
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return lambda texts: shared.value.scores(texts) if shared.value else np.zeros(len(texts))


def score_documents(documents: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, score) per row of documents (doc_id, text), from the whole text.

    Scores lie between 0 and 1.  Texts that are NULL or hold no words score 0,
    and so does every text when labelled examples of one kind were missing."""
    score = _scorer(documents, model)
    return from_texts(documents, lambda texts: [score(texts)], {"score": "double"})


def drop_toxic(documents: DataFrame, model: Model | None) -> DataFrame:
    """The documents that score below THRESHOLD; columns are those of the input."""
    score = _scorer(documents, model)
    return keep_texts(documents, lambda texts: (score(texts) < THRESHOLD).tolist())
