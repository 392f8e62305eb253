"""Ids and texts against the tokenizers library with the same file."""

import os
import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postpulse.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(FILE)
with open(FILE, "rb") as stored:
    OWN = bpe.Vocabulary(stored.read())
# Made up for the test: marks, blanks of many kinds, letters of recent and of no release of Unicode.
ODD = ["", " ", "<|endoftext|>", "a<|endoftext|> b <|endoftext|>", "<|endoftext", " \n\n  x\t 　 y  ", "it's THEY'LL ''s",
       "é é \U0001f468‍\U0001f469", "aᲉb ࢏1 \U00011de0", "\x00\x1c\x85", "1234567890" * 20, "=" * 500,
       "ab" * 300, "a" * 301, "Donaudampfschifffahrtsgesellschaftskapitän" * 3]


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, dtype="<u4").tolist()


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text("ab c'sté\n 12!<|>", max_size=300), st.text("the inga", min_size=65, max_size=400)))
def test_same_ids_and_text(text):
    expected = LIBRARY.encode(text, add_special_tokens=False).ids
    assert ids(OWN.encode(text)) == expected
    assert OWN.decode(OWN.encode(text)) == LIBRARY.decode(expected, skip_special_tokens=False) == text


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(text):
    assert ids(OWN.encode(text)) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_both_ways_of_merging_agree():
    draw = random.Random(3)
    for _ in range(300):
        word = "".join(draw.choices("etaoin shrdlu", k=draw.randint(1, 60))).encode()
        assert ids(OWN.merge_short(word)) == OWN.merge_long(word).tolist()


def test_long_texts_are_cut_without_a_trace(monkeypatch):
    monkeypatch.setattr(bpe, "PART", 10)
    text = "One two  three\n four 'll é　 five. " * 40
    assert ids(OWN.encode(text)) == LIBRARY.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("word", [" " * 3_000_000, "x" * 1_000_000, "".join(random.Random(1).choices("abcdefghij", k=500_000))])
def test_endless_words_take_seconds(word):
    start = time.monotonic()
    packed = OWN.encode(word)
    assert time.monotonic() - start < 30 and OWN.decode(packed) == word


def test_table(spark):
    rows = [(i, text, "clash") for i, text in enumerate([None, *ODD, *ODD])] + [(None, "no id", "clash")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    vocabulary = bpe.open_vocabulary(documents, FILE)
    decoded = {r.doc_id: (ids(r.ids), r.text) for r in bpe.decode(bpe.encode(documents, vocabulary), vocabulary).collect()}
    assert decoded == {i: (LIBRARY.encode(text or "", add_special_tokens=False).ids, text or "") for i, text, _ in rows}
    assert bpe.encode(documents.limit(0), vocabulary).collect() == []


def test_other_vocabularies_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as stored, pytest.raises(ValueError):
        bpe.Vocabulary(stored.read())
