"""Reply-graph jobs against small brute-force computations."""

import re

import numpy as np
import pytest

from postpulse.operators import graph
from postpulse.plans import jobs
from tests.compare import duck
from tests.conftest import data_dir


def reply_rows(root):
    return duck(root, """SELECT a.id, a.user_id, r.id AS target FROM post_archive a, unnest(a.reply_to) AS t(r)""")


def edges_of(root):
    out = []
    for i, u, t in zip(*[reply_rows(root)[c] for c in ("id", "user_id", "target")]):
        if t is not None and re.fullmatch(r"[+-]?[0-9]+", t) and u is not None and int(t) != int(u):
            out.append((int(i), int(u), int(t)))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_match_union_find(spark, folder):
    root = data_dir(folder)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, u, v in edges_of(root):
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = sorted((n, min(g), len(g)) for g in groups.values() for n in g)
    got = sorted(tuple(r) for r in jobs.reply_graph_components(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pagerank_matches_dense_power_iteration(spark, folder):
    root = data_dir(folder)
    weights = {}
    for i, u, v in set(edges_of(root)):
        weights[(u, v)] = weights.get((u, v), 0) + 1
    nodes = sorted({u for u, _ in weights} | {v for _, v in weights})
    index = {n: k for k, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (u, v), w in weights.items():
        m[index[v], index[u]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    got = {row["user_id"]: (row["rank"], row["in_weight"]) for row in jobs.reply_graph_pagerank(spark, root).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-9
    for node in nodes:
        assert abs(got[node][0] - r[index[node]]) < 1e-9
        assert got[node][1] == sum(w for (_, b), w in weights.items() if b == node)


def test_pagerank_sends_no_table_of_accounts_to_the_driver(spark):
    posts = spark.createDataFrame([(n, n % 7, [(str(n % 5),)]) for n in range(40)],
                                  "id long, user_id long, reply_to array<struct<id: string>>")
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "1b")  # any broadcast fails
    try:
        assert abs(sum(r["rank"] for r in graph.pagerank(posts).collect()) - 1) < 1e-6
    finally:
        spark.conf.unset(limit)
