"""Near-duplicate groups against comparing every pair of whole texts."""

import random
import re

import pytest

from postpulse.llm import near_duplicates, words

SCHEMA = "doc_id long, text string, lang string, row string"


def brute_sets(text, k):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(found) < k:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + k]) for i in range(len(found) - k + 1)}


def brute_classes(rows, k, percent):
    sets = {i: brute_sets(t, k) for i, t in rows}
    label = {i: i for i in sets}
    ids = sorted(sets)
    for x in ids:
        for y in ids:
            both = len(sets[x] & sets[y])
            if x < y and both and 100 * both >= percent * len(sets[x] | sets[y]) and label[x] != label[y]:
                low, high = sorted((label[x], label[y]))
                label = {i: low if v == high else v for i, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in ids}


def invented_documents():
    """Made-up word sequences: chains of edits, exact copies, short and odd texts."""
    rng = random.Random(4)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    rows, number = [], 0
    for _ in range(12):
        text = [rng.choice(vocabulary) for _ in range(rng.randint(30, 120))]
        for _ in range(rng.randint(1, 9)):
            rows.append((number, rng.choice([" ", "\n", "\t "]).join(text)))
            number += rng.randint(1, 3)
            if rng.random() < 0.7:
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "one two"),
             (906, "one two"), (907, "one two"), (908, "x " * 30000), (909, "x " * 40000)]
    return rows


@pytest.mark.parametrize("k,percent", [(3, 85), (5, 80)])
def test_classes_match_all_pairs(spark, k, percent):
    rows = invented_documents()
    df = spark.createDataFrame([(i, t, "en", "x") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates.duplicate_classes(df, k, percent).collect()}
    assert got == brute_classes(rows, k, percent)


def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "GROUP_BLOCK", 3)
    rows = invented_documents()
    df = spark.createDataFrame([(i, t, "en", "x") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates.duplicate_classes(df, 3, 85).collect()}
    assert got == brute_classes(rows, 3, 85)


def test_one_document_of_a_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(4, text, "en", "a"), (2, text + " more", "en", "b"), (2, text + " more", "en", "b"),
            (7, "quite another text of some words", None, None), (8, None, "en", "c"), (9, None, "en", "c"),
            (None, text, "en", "d")]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = near_duplicates.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 2, 7, 8, 9]


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.duplicate_classes(df).count() == 0
    assert near_duplicates.drop_near_duplicates(df).count() == 0


def test_word_hashes_do_not_depend_on_place():
    texts = ["Alpha beta ALPHA", None, "beta\x0balpha", ""]
    table = words.Words(texts)
    codes = table.codes.tolist()
    assert codes[0] == codes[2] == codes[4] and codes[1] == codes[3] and codes[0] != codes[1]
    assert table.first.tolist() == [0, 3, 3, 5, 5]
