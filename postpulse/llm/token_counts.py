"""Tokens of sections, from encoding each document once.

A document is encoded whole, so its tokens are those that training sees.  Token
spans are then joined with the spans of its sections; a token that crosses a
boundary belongs to the section that holds its first byte.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from .batches import from_texts
from .bpe import WORDS
from .files import storage

# How the rank files' vocabulary splits texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs that the library's own splitting cannot stand; their words are found one by one.
ENDLESS = re.compile(r"(?<!\s)\s{20000}|(?<!\S)\S{20000}")
SECTION = re.compile(rb"[^\n]*\n|[^\n]+\Z")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    known = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    length = np.zeros(max(known.values()) + 1, dtype=np.int64)
    for token, rank in known.items():
        length[rank] = len(token)
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=known, special_tokens={}), length


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text of any kind."""
    if len(text) < 20_000 or not ENDLESS.search(text):
        return encoding.encode_ordinary(text)
    return [token for word in WORDS.finditer(text) for token in encoding._encode_single_piece(word[0])]


def allocate(token_lengths: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Number of tokens that start in each section.

    Tokens and sections both follow each other without gaps; ``section_ends``
    are the byte offsets behind each section."""
    starts = np.cumsum(token_lengths) - token_lengths
    return np.diff(np.searchsorted(starts, section_ends, side="left"), prepend=0)


def section_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, sections) per row of documents (doc_id, text).

    ``vocabulary`` is the path of a rank file.  Sections are the lines of the
    text with their line feeds, as structs of byte offsets and token counts in
    order; the counts add up to n_tokens.  No text, or an empty one, has no
    sections and 0 tokens."""
    where, path = storage(vocabulary)
    with where.open_input_file(path) as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(texts: list) -> list[list]:
        encoding, length = _encoding(ranks.value)
        totals, sections = [], []
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            tokens = np.array(encode(encoding, text or ""), dtype=np.int64)
            ends = np.array([m.end() for m in SECTION.finditer(data)], dtype=np.int64)
            counts = allocate(length[tokens], ends).tolist()
            ends = ends.tolist()
            totals.append(len(tokens))
            sections.append([{"start": a, "stop": b, "tokens": n} for a, b, n in zip([0, *ends], ends, counts)])
        return [totals, sections]
    return from_texts(documents, count, {
        "n_tokens": "long", "sections": "array<struct<start:long,stop:long,tokens:long>>"})
