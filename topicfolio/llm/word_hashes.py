"""Hashes of the words of many texts at once, computed on an Arrow column's UTF-8 bytes.

Splitting texts into Python strings costs far more than the hashing itself, so
the bytes of a whole batch go through NumPy: a table marks the separator
bytes, and one prefix sum of a polynomial over the bytes gives the 64-bit hash
of every word.  Separators must be ASCII, which never occurs inside a
multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes hashed at a time; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, grown as longer chunks come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES)
            step = np.full(size, _BASE, np.uint64)
            back = np.full(size, _INVERSE, np.uint64)
            step[0] = back[0] = 1
            self.up, self.down = np.multiply.accumulate(step), np.multiply.accumulate(back)
        up, down = self.up[:n], self.down[:n]
        if len(self.up) > 8 * CHUNK_BYTES:  # one very long text must not hold memory for good
            self.__init__()
        return up, down


_POWERS = _Powers()


@dataclass(frozen=True)
class WordChunk:
    """The words of some neighbouring texts: their hashes, and where they lie in the texts' joined bytes."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray  # for each word, which text it belongs to


def word_chunks(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Iterator[WordChunk]:
    """All words of all texts in order, about ``CHUNK_BYTES`` of text at a time."""
    for first, at, chunk, hashes, starts, ends in _spans(texts, separators):
        yield WordChunk(chunk, hashes, starts, ends, first + np.searchsorted(at, starts, "right") - 1)


def text_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Iterator[np.ndarray]:
    """For each text in turn, the hashes of its words in order; none for NULL.

    A-Z count as a-z.  A word is a longest run of bytes that are not separators.
    """
    for hashes, cuts in _chunks(texts, separators):
        for first, last in cuts:
            yield hashes[first:last]


def text_shingles(texts: pa.Array, width: int, separators: bytes = WHITE_SPACE) -> Iterator[np.ndarray]:
    """For each text in turn, the sorted distinct hashes of its runs of ``width`` words.

    Fewer words count as one run; a NULL text and one without words have none.
    """
    for hashes, cuts in _chunks(texts, separators):
        runs = _runs(hashes, width)
        for first, last in cuts:
            if last - first < width:
                yield _runs(hashes[first:last], last - first)
                continue
            found = np.sort(runs[first : last - width + 1])
            new = np.empty(len(found), bool)
            new[0] = True
            np.not_equal(found[1:], found[:-1], out=new[1:])
            yield found[new]


def _chunks(texts: pa.Array, separators: bytes) -> Iterator[tuple[np.ndarray, list[tuple[int, int]]]]:
    """The word hashes of some texts at a time, and where each text's words begin and end."""
    known = np.asarray(texts.is_valid())
    for first, at, _, hashes, starts, _ in _spans(texts, separators):
        cuts = np.searchsorted(starts, at)
        valid = known[first : first + len(at) - 1]
        yield hashes, list(zip(cuts[:-1].tolist(), np.where(valid, cuts[1:], cuts[:-1]).tolist()))


def _spans(texts: pa.Array, separators: bytes) -> Iterator[tuple]:
    """For some texts at a time: the first one's number, their bounds, their bytes, and their words' hashes, starts and ends."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    values = _BYTE_VALUES.copy()
    values[65:91] = values[97:123]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        at = offsets[first : last + 1] - offsets[first]
        chunk = data[offsets[first] : offsets[last]]
        yield first, at, chunk, *_chunk_words(chunk, at, values, inside)
        first = last


def _chunk_words(chunk: np.ndarray, at: np.ndarray, values: np.ndarray, inside: np.ndarray):
    n = len(chunk)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = inside[chunk]
    edge = np.zeros(n + 1, bool)  # a text begins or ends here, so a word does too
    edge[at] = True
    before = np.concatenate(([False], word[:-1])) & ~edge[:-1]
    after = np.concatenate((word[1:], [False])) & ~edge[1:]
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    up, down = _POWERS.of(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[chunk] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    n = max(len(words) - width + 1, 0) if width else 0
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(_BASE) + words[k : k + n]
    return mix(out)
