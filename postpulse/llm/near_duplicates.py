"""Groups of near-duplicate documents by MinHash and an exact check.

1. Every text becomes a set of word shingles, a fingerprint of the set and a
   MinHash signature.  Equal sets collapse to one representative.
2. Representatives are posted under each (coordinate, value) of a prefix of
   their signature.  Two signatures that agree in at least ``m`` of K
   coordinates agree in one of any K - m + 1, so the prefix loses no pair.
   Within a posting list agreements are counted; pairs that an earlier
   coordinate already joined, or that are already connected, are skipped, so a
   list of n near copies leaves at most n - 1 links, not n * n.
3. The links form loose groups.  Inside each, whole shingle sets are compared
   and only links that meet the similarity stay.
Lists and groups over a block size are cut into blocks, and each pair of blocks
is a task of its own, so a hot value never meets in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.common import bounded_broadcast
from ..operators.components import component_labels
from .batches import from_texts
from .store import materialize, whole_rows
from .words import mix, shingle_sets

COORDINATES = 24
# Probability that a pair exactly at the similarity agrees in too few coordinates.
MISS = 5e-6
LIST_BLOCK = 2048
GROUP_BLOCK = 512
_random = np.random.Generator(np.random.PCG64(7))
_FACTORS = _random.integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def least_agreements(similarity: float, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """Largest m for which a pair at the similarity agrees in fewer than m
    coordinates with a probability of at most ``miss``."""
    tail = 0.0
    for m in range(coordinates + 1):
        tail += math.comb(coordinates, m) * similarity**m * (1 - similarity)**(coordinates - m)
        if tail > miss:
            return max(1, m)
    return coordinates


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash of the set under each of the hash functions."""
    best = np.full(COORDINATES, 2**32 - 1, dtype=np.uint64)
    for i in range(0, len(shingles), 65536):
        part = (shingles[None, i:i + 65536] * _FACTORS[:, None]) >> np.uint64(32)
        best = np.minimum(best, part.min(axis=1))
    return best.astype(">u4")


def _features(k: int):
    def run(texts: list) -> list[list]:
        size, first, second, signatures = [], [], [], []
        for s in shingle_sets(texts, k):
            size.append(len(s))
            first.append(int(s.sum(dtype=np.uint64).view(np.int64)))
            second.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)))
            signatures.append(signature(s).tobytes() if len(s) else None)
        return [size, first, second, signatures]
    return run


def _blocks(rows: DataFrame, keys: list[str], by: str, block: int) -> DataFrame:
    """Add ``cell``: groups over ``block`` rows are cut into blocks by a hash
    of ``by``, and a row goes to the cell of its block with every other."""
    large = materialize(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block)
                        .select(*keys, F.ceil(F.col("_n") / block).cast("int").alias("_parts")), "large-groups")
    own = F.pmod(F.xxhash64(by), F.col("_parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("_parts") - 1),
                        lambda j: F.least(own, j) * F.col("_parts") + F.greatest(own, j))
    return (rows.join(bounded_broadcast(large), keys, "left")
            .withColumn("cell", F.explode(F.when(F.col("_parts").isNull(), F.array(F.lit(0))).otherwise(cells)))
            .drop("_parts"))


def _list_links(lists: np.ndarray, coordinate: np.ndarray, nodes: np.ndarray, signatures: np.ndarray,
                least: int) -> tuple[list, list]:
    """Links within posting lists whose rows stand together; ``lists`` numbers them."""
    n = len(nodes)
    if not n:
        return [], []
    bounds = np.flatnonzero(np.diff(lists, prepend=-1))
    ends = np.repeat(np.append(bounds[1:], n), np.diff(np.append(bounds, n)))
    begins = np.repeat(bounds, np.diff(np.append(bounds, n)))
    root = np.arange(n)
    left, right = [], []
    at, step = np.arange(n), 1
    while True:
        at = at[at + step < ends[at]]
        if not len(at):
            return left, right
        i = at[root[at] != root[at + step]]
        same = signatures[i] == signatures[i + step]
        close = same.sum(axis=1) >= least
        for a, equal in zip(i[close].tolist(), same[close]):
            b = a + step
            if root[a] != root[b]:
                part = root[begins[a]:ends[a]]
                part[part == root[b]] = root[a]
                if not equal[:coordinate[a]].any():
                    left.append(nodes[a])
                    right.append(nodes[b])
        step += 1


def _posting_links(least: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = held.iloc[-1]
            tail = ((held["coordinate"] == last["coordinate"]) & (held["value"] == last["value"])
                    & (held["cell"] == last["cell"])).to_numpy()
            if tail.all():
                continue
            yield links_of(held[~tail])
            held = held[tail].reset_index(drop=True)
        if held is not None and len(held):
            yield links_of(held)

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        value = np.frombuffer(b"".join(rows["value"]), dtype=">u4").astype(np.int64)
        coordinate, cell = rows["coordinate"].to_numpy(), rows["cell"].to_numpy()
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (np.diff(value) != 0) | (np.diff(coordinate) != 0) | (np.diff(cell) != 0)
        lists = np.cumsum(new)
        shared = np.flatnonzero(np.bincount(lists)[lists] > 1)
        signatures = np.frombuffer(b"".join(rows["signature"].iloc[shared]), dtype=np.uint32).reshape(-1, COORDINATES)
        a, b = _list_links(lists[shared], coordinate[shared], rows["node"].to_numpy()[shared], signatures, least)
        return pd.DataFrame({"a": np.array(a, dtype=np.int64), "b": np.array(b, dtype=np.int64)})
    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections among a block of sets."""
    shared = np.zeros((len(sets), len(sets)))
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    counts = np.bincount(column, minlength=len(values))
    keep = counts[column] > 1
    number = np.cumsum(counts > 1) - 1
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 8192
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        held = np.zeros((len(sets), min(width, int(column[b - 1]) - begin + 1)), dtype=np.float32)
        held[row[a:b], column[a:b] - begin] = 1
        shared += held @ held.T
    return shared


def _exact_links(k: int, percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        sets = list(shingle_sets(group["text"].tolist(), k))
        size = np.array([len(s) for s in sets], dtype=float)
        both = overlaps(sets)
        linked = (100 * both >= percent * (size[:, None] + size[None, :] - both)) & (both > 0)
        left, right = [], []
        waiting = np.ones(len(nodes), dtype=bool)
        for i in range(len(nodes)):
            if waiting[i]:
                reached = np.zeros(len(nodes), dtype=bool)
                front = reached.copy()
                front[i] = True
                while front.any():
                    reached |= front
                    front = linked[front].any(axis=0) & ~reached
                waiting &= ~reached
                others = nodes[reached]
                left += [nodes[i]] * len(others)
                right += others.tolist()
        out = pd.DataFrame({"a": left, "b": right}, dtype="int64")
        return out[out["a"] != out["b"]]
    return run


def duplicate_classes(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of documents (doc_id, text).

    Two documents are linked when their shingle sets share at least
    ``percent`` hundredths of their union; component_id is the smallest doc_id
    reachable over links.  Documents without words are linked with nothing.
    Rows that repeat a doc_id count as one document that holds all its texts.
    A row without doc_id keeps component_id NULL and joins no group."""
    features = materialize(from_texts(documents, _features(shingle_words), {
        "n_shingles": "long", "set_a": "long", "set_b": "long", "signature": "binary"}), "shingle-sets")
    key = ["n_shingles", "set_a", "set_b"]
    sets = materialize(features.where("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature"),
        F.max("doc_id").alias("last")), "distinct-sets")

    least = least_agreements(percent / 100)
    prefix = COORDINATES - least + 1
    postings = sets.select("node", "signature", F.explode(F.sequence(F.lit(0), F.lit(prefix - 1))).alias("coordinate")) \
        .withColumn("value", F.expr("substring(signature, coordinate * 4 + 1, 4)"))
    where = ["coordinate", "value", "cell"]
    loose = (_blocks(postings, ["coordinate", "value"], "node", LIST_BLOCK)
             .select("node", "signature", *where).repartition(*where).sortWithinPartitions(*where)
             .mapInPandas(_posting_links(least), "a long, b long"))
    groups = component_labels(loose).select(F.col("node").alias("doc_id"), F.col("label").alias("group"))

    members = (documents.select("doc_id", "text").join(bounded_broadcast(groups), "doc_id")
               .select(F.col("doc_id").alias("node"), "group", "text"))
    exact = (_blocks(members, ["group"], "node", GROUP_BLOCK).groupBy("group", "cell")
             .applyInPandas(_exact_links(shingle_words, percent), "a long, b long"))
    labels = component_labels(exact)

    # Only sets of several documents, or linked to others, need more than their own id.
    classes = materialize(
        sets.join(labels, "node", "left").where("label is not null or last > node")
        .select(*key, F.coalesce("label", "node").alias("component_id")), "duplicate-classes")
    return features.join(classes, key, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the smallest doc_id stays.

    Columns are those of the input.  Documents without text, words or doc_id
    all stay.  Of rows that repeat a kept doc_id, the one with the smallest
    text stays, unless it has no words."""
    classes = duplicate_classes(documents, shingle_words, percent)
    spare = materialize(classes.where("n_shingles > 0").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("copies"))
        .where("component_id < doc_id or copies > 1"), "spare-documents")
    rows = whole_rows(documents).select("row", F.col("row.doc_id").alias("doc_id"))
    marked = rows.join(bounded_broadcast(spare), "doc_id", "left")
    has_words = F.coalesce(F.col("row.text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    once = marked.where(F.col("component_id").isNull() | ~has_words)
    repeated = (marked.where(has_words & (F.col("component_id") == F.col("doc_id")))
                .groupBy("doc_id").agg(F.min_by("row", F.col("row.text")).alias("row")))
    return once.select("row.*").unionByName(repeated.select("row.*"))
