"""Words and shingles of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Words are known by 64-bit hashes
of their bytes.  Texts are worked on in slices of bounded size, so memory does
not follow the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SLICE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES * 2)
        tables = []
        for factor in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers, _inverses = tables
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(33))


class Words:
    """The words of a slice of texts: byte spans, hashes and each text's range."""

    def __init__(self, texts: Sequence[str | None]):
        encoded = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
        self.data = _LOWER[np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)]
        inside = ~_SPACE[self.data]
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
        self.start, self.end = edges[0::2], edges[1::2]
        ends = np.cumsum(np.fromiter((len(e) + 1 for e in encoded), dtype=np.int64, count=len(encoded)))
        # Words of text i are those from first[i] to first[i + 1].
        self.first = np.concatenate([[0], np.searchsorted(self.start, ends)])
        self._sums: np.ndarray | None = None

    def _prefix_sums(self) -> np.ndarray:
        if self._sums is None:
            powers, _ = _power_tables(len(self.data) + 1)
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_CODES[self.data] * powers[:len(self.data)], out=self._sums[1:])
        return self._sums

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte spans; equal bytes give equal hashes anywhere."""
        sums = self._prefix_sums()
        _, inverses = _power_tables(len(sums))
        return mix((sums[end] - sums[start]) * inverses[start])

    @property
    def codes(self) -> np.ndarray:
        return self.spans(self.start, self.end)


def slices(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about SLICE_BYTES characters; a longer text stands alone."""
    begin, held = 0, 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if held and held + n > SLICE_BYTES:
            yield begin, i
            begin, held = i, 0
        held += n + 1
    if begin < len(texts):
        yield begin, len(texts)


def _combined(codes: np.ndarray, k: int) -> np.ndarray:
    """One hash for every k words in a row."""
    n = len(codes) - k + 1
    total = np.full(n, k, dtype=np.uint64)
    for j in range(k):
        total = total * _U(0xD6E8FEB86659FD93) + codes[j:j + n]
    return mix(total)


def shingle_sets(texts: Sequence[str | None], k: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its k-word shingles.

    A text of fewer words counts as one shingle of all of them; a text without
    words, or no text, has the empty set."""
    for begin, stop in slices(texts):
        words = Words(texts[begin:stop])
        codes = words.codes
        every = _combined(codes, k) if len(codes) >= k else codes[:0]
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= k:
                own = np.sort(every[a:b - k + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif b > a:
                yield _combined(codes[a:b], int(b - a))
            else:
                yield codes[:0]
