"""Byte-pair encoding of texts to token ids, and back, with a stored vocabulary.

A text is split into words, and each word's bytes are merged pair by pair, the
pair that was learned first going first.  A short word keeps the bounds of its
parts and the rank of each two neighbours in plain lists: the lowest rank is
looked up, the bound inside that pair goes, and the ranks beside it are renewed.
Words of any length, such as long runs of blanks, are merged in arrays instead,
all places of a pair at once.  Words met before are looked up.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from .batches import from_texts
from .files import storage

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A word always starts at such a blank, so a text can be cut there.
CUT = regex.compile(r"(?<=\S) (?=\S)")
PART = 1 << 20
# Bytes of a word that is merged in lists and remembered, and words remembered by a task.
SHORT, REMEMBERED = 64, 500_000
NEVER = 1 << 40


@lru_cache(maxsize=1)
def _unsettled() -> frozenset[str]:
    """Letters and digits that only some releases of Unicode know."""
    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    return frozenset(c for c in known if unicodedata.category(c) == "Cn")


def _bytes_of_signs() -> dict[str, int]:
    """How vocabularies write bytes: visible ones as themselves, others as the signs from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(0x100) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary(dict):
    """A tokenizer file, and the words met so far with their ids packed as 32-bit numbers."""

    def __init__(self, stored: bytes):
        super().__init__()
        file = json.loads(stored)
        model, added, split = file["model"], file.get("added_tokens") or [], file["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
                or file.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("only byte-level pair vocabularies without normalizer and prefix space are supported")
        signs = _bytes_of_signs()
        spelled = {token: bytes(map(signs.__getitem__, token)) for token in model["vocab"]}
        self.packed = {spelled[token]: i.to_bytes(4, "little") for token, i in model["vocab"].items()}
        self.tokens = {i: spelled[token] for token, i in model["vocab"].items()}
        self.tokens.update((t["id"], t["content"].encode()) for t in added)
        self.added = {t["content"]: t["id"] for t in added}
        longest_first = sorted(map(regex.escape, self.added), key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(longest_first) + ")") if added else None
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        # A pair is known by its bytes and where they part.
        self.ranks = {(spelled[a] + spelled[b], len(spelled[a])): rank for rank, (a, b) in enumerate(merges)}
        self.first_ranks = {pair: rank for (pair, _), rank in self.ranks.items() if len(pair) == 2}
        # The same merges as arrays, sorted by the ids of the pair.
        vocab = model["vocab"]
        self.width = max(self.tokens) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.rank_of_key = np.argsort(keys)
        self.keys = keys[self.rank_of_key]
        self.byte_ids = np.array([vocab.get(sign, 0) for sign in sorted(signs, key=signs.get)], dtype=np.int64)

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        if len(data) > SHORT:
            return self.merge_long(data).astype("<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        packed = self[word] = self.merge_short(data)
        return packed

    def merge_short(self, word: bytes) -> bytes:
        """Packed ids of a word, by one list of bounds and one of ranks."""
        known = self.ranks.get
        bounds = list(range(len(word) + 1))
        ranks = [self.first_ranks.get(word[i:i + 2], NEVER) for i in range(len(word) - 1)]
        while ranks and (lowest := min(ranks)) < NEVER:
            i = ranks.index(lowest)
            del bounds[i + 1], ranks[i]
            if i < len(ranks):
                a, b, c = bounds[i:i + 3]
                ranks[i] = known((word[a:c], b - a), NEVER)
            if i:
                a, b, c = bounds[i - 1:i + 2]
                ranks[i - 1] = known((word[a:c], b - a), NEVER)
        return b"".join([self.packed[word[a:b]] for a, b in zip(bounds, bounds[1:])])

    def merge_long(self, word: bytes) -> np.ndarray:
        """The same ids, in time that hardly grows faster than the word.

        A merge never makes a pair that ranks before it, so all places of the
        lowest rank can be merged together; of overlapping ones the left goes first."""
        ids = self.byte_ids[np.frombuffer(word, dtype=np.uint8)]
        n = len(ids)
        right, left = np.arange(1, n + 1), np.arange(-1, n - 1)
        ranks, waiting, order = np.full(n, NEVER), {}, []

        def renew(at: np.ndarray) -> None:
            ranks[at] = NEVER
            at = at[right[at] < n]
            keys = ids[at] * self.width + ids[right[at]]
            found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[found] == keys
            at, new = at[known], self.rank_of_key[found[known]]
            ranks[at] = new
            by_rank = np.argsort(new, kind="stable")
            at, new = at[by_rank], new[by_rank]
            first = np.flatnonzero(np.diff(new, prepend=-1))
            for rank, places in zip(new[first].tolist(), np.split(at, first[1:])):
                if rank not in waiting:
                    heapq.heappush(order, rank)
                waiting.setdefault(rank, []).append(places)
        renew(np.arange(n))
        while order:
            rank = heapq.heappop(order)
            at = np.unique(np.concatenate(waiting.pop(rank)))
            at = at[ranks[at] == rank]
            # In a run of overlapping pairs, every other one is merged.
            count = np.arange(len(at))
            starts = np.ones(len(at), dtype=bool)
            starts[1:] = left[at[1:]] != at[:-1]
            at = at[(count - np.maximum.accumulate(np.where(starts, count, 0))) % 2 == 0]
            gone = right[at]
            ids[at], ids[gone], ranks[gone] = self.merged[rank], -1, NEVER
            right[at] = right[gone]
            inside = right[at] < n
            left[right[at[inside]]] = at[inside]
            before = left[at]
            renew(np.unique(np.concatenate([at, before[before >= 0]])))
        return ids[ids >= 0]

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text; added tokens stand for themselves wherever they occur."""
        pieces = self.marks.split(text) if self.marks else [text]
        return b"".join(self.added[piece].to_bytes(4, "little") if i % 2 else b"".join(map(self._pack, _parts(piece)))
                        for i, piece in enumerate(pieces))

    def _pack(self, part: str) -> bytes:
        return b"".join(map(self.__getitem__, _words(part)))

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; ids outside the vocabulary are left out, broken characters replaced."""
        tokens = map(self.tokens.get, np.frombuffer(packed, dtype="<u4").tolist())
        return b"".join(filter(None, tokens)).decode("utf-8", "replace")


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that split into words as the whole does."""
    start = 0
    while len(text) - start > PART and (cut := CUT.search(text, start + PART)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _words(text: str) -> list[str]:
    if text.isascii() or _unsettled().isdisjoint(text):
        return WORDS.findall(text)
    spans = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[a:b] for _, (a, b) in spans]


@lru_cache(maxsize=2)
def _opened(stored: bytes) -> Vocabulary:
    return Vocabulary(stored)


def open_vocabulary(documents: DataFrame, path: str) -> Broadcast:
    """A tokenizer's JSON file, read once and sent to every executor."""
    where, path = storage(path)
    with where.open_input_file(path) as file:
        return documents.sparkSession.sparkContext.broadcast(file.read())


def encode(documents: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """(doc_id, ids) per row of documents (doc_id, text, any others).

    ``ids`` holds a little-endian 32-bit number per token of the whole text, the
    form in which training reads them.  No text, or an empty one, has no ids."""
    return from_texts(documents, lambda texts: [[_opened(vocabulary.value).encode(text or "") for text in texts]],
                      {"ids": "binary"})


def decode(encoded: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """(doc_id, ids, text) per row of (doc_id, ids, any others); no ids give an empty text."""
    encoded = encoded.select("doc_id", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_opened(vocabulary.value).decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])
    return encoded.mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
