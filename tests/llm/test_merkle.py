"""Trees and proofs against a plain recursive version."""

import hashlib

import pytest
from pyspark.sql import functions as F

from postpulse.llm import merkle

SCHEMA = "doc_id long, lang string, source string, n_chars long, text string, path string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, lang, source, n_chars, text, _ = row
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(digests: list[str]) -> tuple[str, list[str]]:
    """Root of one tree, and the joined siblings of each leaf."""
    proofs, at = [""] * len(digests), list(range(len(digests)))
    while len(digests) > 1:
        for i, p in enumerate(at):
            run = p - p % 8
            proofs[i] += "".join(digests[run:p] + digests[p + 1:run + 8])
        at = [p // 8 for p in at]
        digests = [sha("".join(digests[i:i + 8])) for i in range(0, len(digests), 8)]
    return digests[0], proofs


def plain(rows: list[tuple]) -> list[tuple]:
    first = lambda v: (v is not None, v or 0)
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (first(r[0]), leaf(r)))
        trees.append((own, *climb([leaf(r) for r in own])))
    root, tops = climb([t[1] for t in trees])
    return sorted((str(r[0]), leaf(r), sub, root, sha(p + top)) for (own, sub, proofs), top in zip(trees, tops)
                  for r, p in zip(own, proofs))


def rows_of(counts: dict) -> list[tuple]:
    return [(i * 7 % 1000, lang, None if i % 5 == 0 else "web", i, f"Text {i} é", "clash")
            for lang, n in counts.items() for i in range(n)]


@pytest.mark.parametrize("rows", [
    rows_of({"en": 1}), rows_of({"en": 8}), rows_of({"en": 9, None: 1}), rows_of({"en": 600, "de": 65, "": 1, None: 3}),
    rows_of({f"l{i}": 1 + i % 3 for i in range(70)}),
    # Repeated rows, and rows without id, text or anything.
    rows_of({"en": 20}) * 3 + [(None, "en", None, None, None, None)] * 9 + [(None,) * 6] * 2,
], ids=["one", "full run", "lone language", "uneven", "many languages", "odd"])
def test_equals_plain_trees(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA)
    leaves = documents.withColumn("leaf", merkle.leaf_digest("doc_id", "source", "lang", "n_chars", "text"))
    proved = merkle.prove(leaves.repartition(3)).select(
        F.col("row.doc_id").cast("string").alias("doc_id"), "row.leaf", "subroot", "root", merkle.path_digest("path"),
        merkle.fold("row.leaf", "path").alias("again"), merkle.fold(F.sha2("row.leaf", 256), "path").alias("altered"))
    got = proved.collect()
    assert sorted((str(r[0]), *r[1:5]) for r in got) == plain(rows)
    assert all(r.again == r.root != r.altered for r in got)


def test_no_documents(spark):
    leaves = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.prove(leaves).collect() == []
