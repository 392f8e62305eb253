"""Nearest vectors by cosine from a small-world graph per shard.

Vectors are dealt to shards by a hash of their id.  Each shard is a
hierarchical navigable small-world graph over its distinct vectors, stored as
flat neighbour arrays.  Queries search every shard; the shards' nearest are
scored exactly on the original vectors and merged.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import materialize

SHARD_ROWS = 4096
LINKS = 12
BUILD_WIDTH = 64
SEARCH_WIDTH = 64
QUERY_BLOCK = 1024


class Graph:
    """Vectors of unit length and, per level, a row of neighbours for each."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray], entry: int):
        self.vectors, self.levels, self.entry = vectors, levels, entry

    def near(self, query: np.ndarray, start: list[tuple[float, int]], level: int, width: int) -> list[tuple[float, int]]:
        """Up to ``width`` (similarity, node) reached from ``start``, best first."""
        links, vectors = self.levels[level], self.vectors
        seen = {node for _, node in start}
        front = [(-s, node) for s, node in start]
        front.sort()
        best = sorted(start)
        while front:
            s, node = heappop(front)
            if len(best) >= width and -s < best[0][0]:
                break
            fresh = [n for n in links[node].tolist() if n >= 0 and n not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for s, n in zip((vectors[fresh] @ query).tolist(), fresh):
                if len(best) < width:
                    heappush(best, (s, n))
                elif s > best[0][0]:
                    heappop(best)
                    heappush(best, (s, n))
                else:
                    continue
                heappush(front, (-s, n))
        return sorted(best, reverse=True)

    def search(self, query: np.ndarray, width: int) -> list[tuple[float, int]]:
        found = [(float(self.vectors[self.entry] @ query), self.entry)]
        for level in range(len(self.levels) - 1, 0, -1):
            found = self.near(query, found, level, 1)
        return self.near(query, found, 0, width)


def _spread(vectors: np.ndarray, candidates: list[tuple[float, int]], most: int) -> list[int]:
    """Neighbours that are closer to the node than to each other, then the nearest rest."""
    nodes = [n for _, n in candidates]
    between = vectors[nodes] @ vectors[nodes].T
    kept: list[int] = []
    for i, (s, _) in enumerate(candidates):
        if len(kept) < most and (not kept or between[i, kept].max() < s):
            kept.append(i)
    rest = [i for i in range(len(nodes)) if i not in kept]
    return [nodes[i] for i in (kept + rest)[:most]]


def build_graph(vectors: np.ndarray, seed: int = 9) -> Graph:
    """Insert unit vectors one by one at geometrically distributed levels."""
    rng = np.random.Generator(np.random.PCG64(seed))
    heights = np.minimum((-np.log(1 - rng.random(len(vectors))) / np.log(LINKS)).astype(int), 8)
    heights[0] = heights.max()
    room = [LINKS * 2 if level == 0 else LINKS for level in range(heights[0] + 1)]
    graph = Graph(vectors, [np.full((len(vectors), r), -1, dtype=np.int32) for r in room], 0)
    for node in range(1, len(vectors)):
        query = vectors[node]
        found = [(float(vectors[0] @ query), 0)]
        for level in range(heights[0], -1, -1):
            if level > heights[node]:
                found = graph.near(query, found, level, 1)
                continue
            found = graph.near(query, found, level, BUILD_WIDTH)
            links = graph.levels[level]
            chosen = _spread(vectors, found, LINKS)
            links[node, :len(chosen)] = chosen
            for other in chosen:
                free = np.flatnonzero(links[other] < 0)
                if len(free):
                    links[other, free[0]] = node
                else:
                    held = [*links[other].tolist(), node]
                    near = sorted(zip((vectors[held] @ vectors[other]).tolist(), held), reverse=True)
                    links[other] = _spread(vectors, near, room[level])
    return graph


def usable(vector: str):
    """Vectors with components that are all finite and not all zero."""
    column = F.col(vector)
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def _unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_index(vectors: DataFrame, most: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard of vectors (vec_id, vector): its distinct vectors, the
    ``most`` smallest ids of each, and the graph as flat arrays."""
    shards = max(1, -(-vectors.count() // shard_rows))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        rows = np.stack(group["vector"].to_numpy()).astype(np.float64)
        distinct, at = np.unique(rows, axis=0, return_inverse=True)
        ids = group["vec_id"].to_numpy()
        order = np.lexsort((ids, at.ravel()))
        at = at.ravel()[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        held = np.full((len(distinct), most), -1, dtype=np.int64)
        present = np.zeros((len(distinct), most), dtype=np.uint8)
        first = rank < most
        held[at[first], rank[first]] = ids[order][first]
        present[at[first], rank[first]] = 1
        graph = build_graph(_unit(distinct))
        return pd.DataFrame({
            "dims": [rows.shape[1]], "shard": [int(group["shard"].iloc[0])], "vectors": [distinct.tobytes()],
            "ids": [held.tobytes()], "present": [present.tobytes()],
            "links": [[level.tobytes() for level in graph.levels]]})

    dealt = vectors.where("vec_id is not null").where(usable("vector")).select(
        "vec_id", "vector", F.size("vector").alias("dims"),
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    # A fixed number of partitions: shards are small but slow, so none may be joined.
    spread = dealt.repartition(max(2, 2 * shards), "dims", "shard")
    return materialize(spread.groupBy("dims", "shard").applyInPandas(
        build, "dims int, shard int, vectors binary, ids binary, present binary, links array<binary>"), "vector-index")


def nearest(index: DataFrame, queries: DataFrame, k: int = 5, width: int = SEARCH_WIDTH) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest of each query (vec_id,
    vector) by cosine, without itself; ties go to the smaller vec_id.

    Only vectors of the query's length compare.  The index must hold k + 1 ids
    of equal vectors, as the query may be one of them."""
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    asked = queries.where("vec_id is not null").where(usable("vector")).select(
        "vec_id", "vector", F.size("vector").alias("dims"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    shards = index.select("dims", "shard")
    asked = asked.join(F.broadcast(shards), "dims").select(
        "vec_id", "vector", *(F.col(c).alias(f"query_{c}") for c in ("dims", "shard", "block")))
    pieces = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(piece: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(piece) and len(batch):
            row = piece.iloc[0]
            vectors = np.frombuffer(row["vectors"]).reshape(-1, row["dims"])
            ids = np.frombuffer(row["ids"], dtype=np.int64).reshape(len(vectors), -1)
            present = np.frombuffer(row["present"], dtype=np.uint8).reshape(ids.shape).astype(bool)
            graph = Graph(_unit(vectors), [np.frombuffer(x, dtype=np.int32).reshape(len(vectors), -1)
                                           for x in row["links"]], 0)
            norms = np.sqrt((vectors**2).sum(axis=1))
            asked = np.stack(batch["vector"].to_numpy()).astype(np.float64)
            for query_id, query, unit in zip(batch["vec_id"].tolist(), asked, _unit(asked)):
                near = np.array([n for _, n in graph.search(unit, width)])
                score = (vectors[near] * query).sum(axis=1) / (norms[near] * np.sqrt((query**2).sum()))
                rows = [(-s, i) for s, own, there in zip(score.tolist(), ids[near], present[near])
                        for i in own[there].tolist() if i != query_id]
                found += [(query_id, i, -s) for s, i in sorted(rows)[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    each = pieces.groupBy("dims", "shard", "block").cogroup(asked.groupBy("query_dims", "query_shard", "query_block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (each.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
