"""Benchmark items found in training documents.

Every passage of every document is a query against an inverted index of the
benchmark items, scored by BM25.  Scores are shares of what an item's own text
would score, so one threshold fits long and short items.  Retrieval is
document-at-a-time with block maxima: postings that cannot reach the threshold
are skipped, and all items at or above it are returned.  Maxima over small groups
of items tell for many passages at once which of them retrieve nothing.  A hit counts when the
passage also holds enough of the item's question and of its answer.  Passages
are two to four times as long as the item they are compared with, so items of
other lengths never change what counts as one passage.  Only letters and digits
count: case, punctuation and other signs make no difference.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import hits_in_texts, keep_texts
from .store import materialize
from .words import Words, _combined, slices

K1, B = 1.2, 0.75
# Share of an item's own score that a passage must reach.
RETRIEVED = 0.5
# Share of the word triples of the question, and of the answer, that it must hold.
OVERLAP = 0.5
STRIDE = 64
POSTING_BLOCK = 16
GROUP = 4
# Sums of maxima that are held in memory at once.
SUMS_AT_ONCE = 4_000_000
# Items held in memory by a task at once; more items take more passes.
ITEMS_AT_ONCE = 20_000
GRAM = 3
# Marks belong to the letters before them, but the selectors of emoji variants are signs.
_MARKS = "".join(chr(c) for c in range(0x300, 0x20000)
                 if unicodedata.category(chr(c))[0] == "M" and not 0xFE00 <= c <= 0xFE0F)
_SIGNS = re.compile(rf"[^\w \t\r\n{_MARKS}]+")


def _plain(text: str | None) -> str:
    """The text in one case, with a blank for every run of signs."""
    return _SIGNS.sub(" ", (text or "").casefold().replace("_", " "))


def question_and_answer(text: str | None) -> tuple[str, str]:
    """Cut an item before its last sentence; an item of one sentence is both."""
    parts = re.split(r"(?<=[.?!:])\s+|\n+", (text or "").strip())
    if len(parts) < 2:
        return text or "", text or ""
    answer = parts[-1]
    return (text or "").strip()[:-len(answer)], answer


def _grams(codes: np.ndarray) -> np.ndarray:
    return np.unique(_combined(codes, min(GRAM, len(codes)))) if len(codes) else codes


def _runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every run, one run after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


class Totals(NamedTuple):
    """Figures over all items, for an index that holds a part of them."""
    items: int
    words: int
    terms: np.ndarray  # hashes of words in order
    held: np.ndarray  # number of items that hold each


class Item(NamedTuple):
    """An item with the hashes of its words, and of its question's and answer's word runs."""
    id: int | None
    codes: np.ndarray
    parts: list[np.ndarray]


def _hashed(items: list[tuple[int | None, str, str]]) -> list[Item]:
    """The items that hold any words."""
    found = []
    for item_id, question, answer in items:
        words = Words([_plain(question), _plain(answer)])
        if len(words.start):
            codes = words.codes
            found.append(Item(item_id, codes, [_grams(codes[words.first[i]:words.first[i + 1]]) for i in (0, 1)]))
    return found


def _totals(items: list[Item]) -> Totals:
    each = [np.unique(item.codes) for item in items]
    terms, held = np.unique(np.concatenate([*each, np.zeros(0, np.uint64)]), return_counts=True)
    return Totals(len(items), sum(len(item.codes) for item in items), terms, held)


class ItemIndex:
    """Postings of items of similar length with impacts, list maxima and block maxima."""

    def __init__(self, items: list[Item], totals: Totals, stride: int):
        self.items, self.stride = items, stride
        lengths = np.array([len(item.codes) for item in items])
        self.terms, column = np.unique(np.concatenate([item.codes for item in items]), return_inverse=True)
        pairs, times = np.unique(column * len(items) + np.repeat(np.arange(len(items)), lengths), return_counts=True)
        term, item = np.divmod(pairs, len(items))
        among = totals.held[np.searchsorted(totals.terms, self.terms)]
        rarity = np.log1p((totals.items - among + 0.5) / (among + 0.5))
        scale = K1 * (1 - B + B * lengths * totals.items / totals.words)
        impact = rarity[term] * times * (K1 + 1) / (times + scale[item])
        impact /= np.bincount(item, impact)[item]
        bounds = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.postings = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = impact[a:b]
            maxima = [float(own[i:i + POSTING_BLOCK].max()) for i in range(0, b - a, POSTING_BLOCK)]
            self.postings.append((item[a:b].tolist(), own.tolist(), maxima, max(maxima)))
        # Maxima of each word over groups of neighbouring items.
        self.groups = -(-len(items) // GROUP)
        key = term * self.groups + item // GROUP
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        self.group, self.most = key[starts] % self.groups, np.maximum.reduceat(impact, starts)
        self.group_bounds = np.searchsorted(key[starts] // self.groups, np.arange(len(self.terms) + 1))

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """Term number of each word; -1 for words that no item holds."""
        at = np.minimum(np.searchsorted(self.terms, codes), len(self.terms) - 1)
        return np.where(self.terms[at] == codes, at, -1)

    def reaching(self, terms: np.ndarray, bounds: np.ndarray, threshold: float) -> Iterator[int]:
        """Queries for which the maxima of some group of items add up to
        ``threshold``; no other can retrieve anything.  Query i has the terms
        from bounds[i] on."""
        size = self.group_bounds[terms + 1] - self.group_bounds[terms]
        sums = np.concatenate([[0], np.cumsum(size)])[bounds]
        begin = 0
        while begin < len(bounds) - 1:
            stop = min(int(np.searchsorted(sums, sums[begin] + SUMS_AT_ONCE, "right")) - 1,
                       begin + SUMS_AT_ONCE // self.groups)
            stop = max(stop, begin + 1)
            own = slice(bounds[begin], bounds[stop])
            at = _runs(self.group_bounds[terms[own]], size[own])
            query = np.repeat(np.repeat(np.arange(stop - begin), np.diff(bounds[begin:stop + 1])), size[own])
            most = np.bincount(query * self.groups + self.group[at], self.most[at], (stop - begin) * self.groups)
            yield from begin + np.flatnonzero(most.reshape(-1, self.groups).max(axis=1) >= threshold - 1e-6)
            begin = stop

    def retrieve(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All (item number, score) with a score of at least ``threshold``."""
        threshold -= 1e-9
        found, cursors = [], [[self.postings[t][0][0], 0, *self.postings[t]] for t in terms]

        def advance(cursor: list, target: int) -> None:
            cursor[1] = bisect_left(cursor[2], target, cursor[1])
            cursor[0] = cursor[2][cursor[1]] if cursor[1] < len(cursor[2]) else len(self.items)

        while True:
            cursors = sorted((c for c in cursors if c[0] < len(self.items)), key=lambda c: c[0])
            bound, pivot = 0.0, None
            for k, c in enumerate(cursors):
                bound += c[5]
                if bound >= threshold:
                    pivot = c[0]
                    break
            if pivot is None:
                return found
            while k + 1 < len(cursors) and cursors[k + 1][0] == pivot:
                k += 1
            bound, after = 0.0, len(self.items) if k + 1 == len(cursors) else cursors[k + 1][0]
            for c in cursors[:k + 1]:
                at = bisect_left(c[2], pivot, c[1])
                if at < len(c[2]):
                    bound += c[4][at // POSTING_BLOCK]
                    last = min(len(c[2]), (at // POSTING_BLOCK + 1) * POSTING_BLOCK) - 1
                    after = min(after, c[2][last] + 1)
            if bound < threshold:
                for c in cursors[:k + 1]:
                    advance(c, max(after, pivot + 1))
                continue
            score = 0.0
            for c in cursors[:k + 1]:
                advance(c, pivot)
                if c[0] == pivot:
                    score += c[3][c[1]]
                    advance(c, pivot + 1)
            if score >= threshold:
                found.append((pivot, score))

    def hits(self, codes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, tuple[float, float, float]]]:
        """(text number, item number, (score, question overlap, answer overlap))
        of each passage that holds an item; text i has the words from first[i] on."""
        length, window = np.diff(first), 2 * self.stride
        passages = np.where(length > 0, np.maximum(0, -(-(length - window) // self.stride)) + 1, 0)
        text = np.repeat(np.arange(len(length)), passages)
        order = np.arange(passages.sum()) - np.repeat(np.cumsum(passages) - passages, passages)
        start = first[text] + order * self.stride
        end = np.minimum(start + window, first[text + 1])
        # Each passage is a query of the distinct item words that it holds.
        numbers = self.numbers(codes)
        known = np.flatnonzero(numbers >= 0)
        low, high = np.searchsorted(known, start), np.searchsorted(known, end)
        query = np.repeat(np.arange(len(text)), high - low)
        pairs = np.unique(query * len(self.terms) + numbers[known[_runs(low, high - low)]])
        query, term = np.divmod(pairs, len(self.terms))
        bounds = np.searchsorted(query, np.arange(len(text) + 1))
        for p in self.reaching(term, bounds, RETRIEVED):
            grams = None
            for item, score in self.retrieve(term[bounds[p]:bounds[p + 1]].tolist(), RETRIEVED):
                if grams is None:
                    own = codes[start[p]:end[p]]
                    grams = np.concatenate([_combined(own, k) for k in range(1, GRAM + 1) if len(own) >= k])
                shares = [float(np.isin(part, grams).mean()) if len(part) else 1.0 for part in self.items[item].parts]
                if min(shares) >= OVERLAP:
                    yield int(text[p]), item, (score, *shares)


class Benchmark:
    """Indexes of benchmark items, one for every doubling of their length.

    Scores follow ``totals``, or the given items if these are all."""

    def __init__(self, items: list[tuple[int | None, str, str]], totals: Totals | None = None):
        groups: dict[int, list[Item]] = {}
        hashed = _hashed(items)
        for item in hashed:
            groups.setdefault(max(STRIDE, 1 << (len(item.codes) - 1).bit_length()), []).append(item)
        totals = totals or _totals(hashed)
        self.indexes = [ItemIndex(group, totals, stride) for stride, group in sorted(groups.items())]

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int | None, float, float, float]]:
        """(text number, item id, score, question overlap, answer overlap) of
        every item in every text, by its best passage."""
        for begin, stop in slices(texts):
            words = Words([_plain(text) for text in texts[begin:stop]])
            codes = words.codes
            best: dict[tuple[int, int, int], tuple] = {}
            for number, index in enumerate(self.indexes):
                for text, item, figures in index.hits(codes, words.first):
                    key = (text, number, item)
                    best[key] = max(best.get(key, (0.0,)), figures)
            for (text, number, item), figures in sorted(best.items()):
                yield begin + text, self.indexes[number].items[item].id, *figures


def _totals_by_part(items: DataFrame) -> Callable[[int], Totals]:
    """Totals over all items (part, question, answer), with the words of one part."""
    @F.pandas_udf("array<long>")
    def hashes(texts: pd.Series) -> pd.Series:
        texts, out = [_plain(text) for text in texts], []
        for begin, stop in slices(texts):
            words = Words(texts[begin:stop])
            out += np.split(words.codes.view(np.int64), words.first[1:-1])
        return pd.Series(out, dtype=object)

    words = materialize(items.select("part", hashes(F.concat_ws("\n", "question", "answer")).alias("words"))
                        .where(F.size("words") > 0), "item-words")
    size = F.size("words")
    figures = [int(n or 0) for n in words.agg(F.count(size), F.sum(size)).first()]
    held = materialize(words.select("part", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("held"), F.collect_set("part").alias("parts")), "item-word-counts")

    def of(part: int) -> Totals:
        rows = held.where(F.array_contains("parts", F.lit(part).cast("long"))).select("word", "held").toPandas()
        terms = rows["word"].to_numpy(dtype=np.int64).view(np.uint64)
        order = np.argsort(terms)
        return Totals(*figures, terms[order], rows["held"].to_numpy(dtype=np.int64)[order])
    return of


def _indexes(items: DataFrame) -> Iterator:
    """Shared indexes over items (item_id, question, answer), a bounded part each."""
    spark = items.sparkSession
    parts = max(1, -(-items.count() // (ITEMS_AT_ONCE // 2)))
    items = items.select("item_id", "question", "answer", F.pmod(
        F.xxhash64("item_id", "question"), F.lit(parts)).cast("long").alias("part"))
    totals = _totals_by_part(items) if parts > 1 else lambda part: None
    for part in range(parts):
        rows = items.where(F.col("part") == part)
        yield spark.sparkContext.broadcast(Benchmark(sorted(
            ((r.item_id, r.question or "", r.answer or "") for r in rows.collect()),
            key=lambda item: (item[0] is None, item[0] or 0, *item[1:])), totals(part)))


def items_of(benchmark: DataFrame) -> DataFrame:
    """(item_id, question, answer) from items that come as one text."""
    cut = F.udf(question_and_answer, "struct<question:string,answer:string>")
    return benchmark.select("item_id", cut("text").alias("parts")).select("item_id", "parts.*")


def contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap): every
    benchmark item that a document (doc_id, text) holds.

    Texts that are NULL or have no letters or digits hold none; items without
    any are in none.  Repeated documents or items give repeated rows.  An item
    whose item_id is NULL counts as any other: its rows have a NULL item_id."""
    found = None
    for shared in _indexes(items):
        part = hits_in_texts(documents, lambda texts, own=shared: list(own.value.search(texts)), {
            "item_id": "long", "score": "double", "question_overlap": "double", "answer_overlap": "double"})
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; columns are those of the input."""
    def keep(shared):
        def run(texts: list) -> list[bool]:
            bad = {hit[0] for hit in shared.value.search(texts)}
            return [i not in bad for i in range(len(texts))]
        return run

    for shared in _indexes(items):
        documents = keep_texts(documents, keep(shared))
    return documents
