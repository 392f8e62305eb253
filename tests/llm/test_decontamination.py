"""Benchmark leaks against scoring every item, and in odd tables."""

import math
import random

import numpy as np

from postpulse.llm import decontamination as d
from postpulse.llm.words import Words


def invented_items(n, seed):
    """Made-up benchmark items of a question and an answer."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(150)]
    return [(i, " ".join(rng.choices(words, k=rng.randint(6, 25))) + "?", " ".join(rng.choices(words, k=rng.randint(2, 9))))
            for i in range(n)]


def test_retrieval_finds_all_items_above_threshold():
    items = invented_items(120, 1)
    [index] = d.Benchmark(items).indexes
    rng = random.Random(2)
    for threshold in (0.2, 0.5, 0.9):
        for _ in range(40):
            text = " ".join([f"w{rng.randrange(200)}" for _ in range(60)] + items[rng.randrange(120)][1].split())
            terms = np.unique(index.numbers(Words([text]).codes))
            terms = terms[terms >= 0].tolist()
            score = np.zeros(len(items))
            for t in terms:
                for item, impact in zip(*index.postings[t][:2]):
                    score[item] += impact
            want = {i: round(s, 9) for i, s in enumerate(score) if s >= threshold}
            assert {i: round(s, 9) for i, s in index.retrieve(terms, threshold)} == want


def test_leaks_are_found_and_clean_documents_stay(spark):
    items = invented_items(30, 3)
    filler = " ".join(f"f{i}" for i in range(5000))
    docs = [(i, f"{filler} {q} {a} {filler}", "x") for i, q, a in items]
    docs += [(100, filler, None), (101, None, "x"), (102, "", "x"), (103, items[3][2], "x"), (None, filler, "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*items, (900, None, ""), (None, "w1 w2 w3", "w4")],
                                  "item_id long, question string, answer string")
    pairs = {(r.doc_id, r.item_id) for r in d.contaminated(df, bench).collect()}
    assert pairs == {(i, i) for i in range(30)}
    kept = d.drop_contaminated(df, bench)
    assert kept.columns == df.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 100, 101, 102, 103]
    assert d.contaminated(df, bench.limit(0)).count() == 0
    assert d.contaminated(df.limit(0), bench).count() == 0


def bm25_hits(items, text):
    """Items in a text, by plain BM25 of every item against every passage."""
    bags = {i: (q + " " + a).replace("?", "").split() for i, q, a in items}
    mean = sum(map(len, bags.values())) / len(bags)

    def score(i, words):
        total = 0.0
        for w in set(bags[i]) & words:
            held, tf = sum(w in bag for bag in bags.values()), bags[i].count(w)
            idf = math.log(1 + (len(bags) - held + 0.5) / (held + 0.5))
            total += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(bags[i]) / mean))
        return total

    def triples(words):
        k = min(3, len(words))
        return {tuple(words[j:j + k]) for j in range(len(words) - k + 1)}

    found, words = {}, text.split()
    for i, q, a in items:
        stride = 64
        while stride < len(bags[i]):
            stride *= 2
        for start in range(0, max(1, len(words) - stride), stride):
            own = words[start:start + 2 * stride]
            runs = {tuple(own[j:j + k]) for k in (1, 2, 3) for j in range(len(own) - k + 1)}
            shares = [len(part & runs) / len(part) for part in (triples(q.replace("?", "").split()), triples(a.split()))]
            share = score(i, set(own)) / score(i, set(bags[i]))
            if share >= 0.5 and min(shares) >= 0.5:
                found[i] = max(found.get(i, 0), round(share, 9))
    return found


def test_hits_equal_plain_bm25_over_all_passages():
    items = invented_items(40, 7)
    rng = random.Random(8)
    items.append((40, " ".join(f"w{rng.randrange(400)}" for _ in range(150)) + "?", "w1 w2 w3 w4"))
    texts = []
    for _ in range(25):
        words = [f"w{rng.randrange(200)}" for _ in range(rng.randrange(700))]
        for i in rng.sample(range(41), 3):  # whole items, and some with words replaced
            own = (items[i][1] + " " + items[i][2]).replace("?", "").split()
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w if rng.random() < 0.9 else "other" for w in own]
        texts.append(" ".join(words))
    found = {}
    for text, item, score, *_ in d.Benchmark(items).search(texts):
        found.setdefault(text, {})[item] = round(score, 9)
    assert found == {i: hits for i, text in enumerate(texts) if (hits := bm25_hits(items, text))}
    assert sum(map(len, found.values())) > 40


def test_bounds_in_small_steps_find_the_same(monkeypatch):
    items = invented_items(50, 9)
    texts = [" ".join(q + " " + a for _, q, a in items[i:i + 9]) for i in range(40)] + [None, ""]
    whole = list(d.Benchmark(items).search(texts))
    monkeypatch.setattr(d, "SUMS_AT_ONCE", 30)
    assert len(whole) > 300 and list(d.Benchmark(items).search(texts)) == whole


def test_a_long_item_changes_no_other_hit():
    # Made-up item whose question and answer stand 900 words apart in the second text.
    short = (1, "which river runs through the old town of the north?", "the wide green one")
    apart = short[1] + " filler" * 900 + " " + short[2]
    texts = [f"{short[1]} {short[2]}", apart]
    long = (2, " ".join(f"x{i}" for i in range(3000)), "x1 x2 x3")
    assert [hit[:2] for hit in d.Benchmark([short]).search(texts)] == [(0, 1)]
    assert [hit[:2] for hit in d.Benchmark([short, long]).search([*texts, long[1]])] == [(0, 1), (2, 2)]


def test_case_and_signs_make_no_difference():
    # Made-up texts with signs added to their words.
    index = d.Benchmark([(1, "Où est élu le maire de la ville?", "Et éè."), (2, "Straße und Haus und Hof?", "Ja: 3.5!")])
    texts = ["x Où est élu le maire de la ville? et éè.$$$ x", "OÙ EST ÉLU LE MAIRE DE LA VILLE ET ÉÈ",
             "«où»***est_élu—le maire, de la (ville) Et... éè❤️", "STRASSE UND HAUS UND HOF? JA: 3.5", "$$$ ... ?", "Et éè."]
    assert [hit[:2] for hit in index.search(texts)] == [(0, 1), (1, 1), (2, 1), (3, 2)]


def test_scores_do_not_depend_on_the_parts_of_the_benchmark(spark, monkeypatch):
    items = invented_items(60, 5)
    docs = [(i, " ".join([*q.split()[:-2], "other", *a.split()])) for i, q, a in items]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, question string, answer string")

    def rows():
        return sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in d.contaminated(df, bench).collect())
    whole = rows()
    monkeypatch.setattr(d, "ITEMS_AT_ONCE", 40)
    assert len(whole) >= 50 and rows() == whole


def test_items_without_an_id_are_found(spark):
    items = [(None if i < 2 else i, q, a) for i, q, a in invented_items(4, 6)]
    df = spark.createDataFrame([(0, " ".join(q + " " + a for _, q, a in items[:2])), (1, "clean")], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, question string, answer string")
    assert [tuple(r)[:2] for r in d.contaminated(df, bench).collect()] == [(0, None), (0, None)]
    assert [r.doc_id for r in d.drop_contaminated(df, bench).collect()] == [1]


def test_items_in_one_text_are_cut_before_the_last_sentence():
    assert d.question_and_answer("One two? Three.") == ("One two? ", "Three.")
    assert d.question_and_answer("Only one") == ("Only one", "Only one")
    assert d.question_and_answer(None) == ("", "")
