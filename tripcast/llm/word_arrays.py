"""Words of many texts as numpy arrays, without a Python loop over words.

A word is a run of bytes other than the six ASCII white-space characters.
Texts are handled in blocks of a few megabytes, so memory stays flat however
large an Arrow batch is; a text longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on all input bits."""
    h = values.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass
class Block:
    """Texts ``first`` to ``first + size`` of a batch, as one run of bytes."""

    first: int
    size: int
    data: np.ndarray
    offsets: np.ndarray

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes whose ``member`` is true; a run never crosses texts."""
        if not len(member):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        cut = np.zeros(len(member) + 1, dtype=bool)
        cut[self.offsets] = True
        starts = member.copy()
        starts[1:] &= ~member[:-1] | cut[1:-1]
        ends = member.copy()
        ends[:-1] &= ~member[1:] | cut[1:-1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.runs(~_SPACE[self.data])

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text, counted within the block, that holds each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each run; equal bytes, equal hash."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        lengths = ends - starts
        before = np.cumsum(lengths) - lengths
        within = np.arange(int(lengths.sum())) - np.repeat(before, lengths)
        powers = np.full(int(lengths.max()), 0x9E3779B97F4A7C15 | 1, dtype=np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        coded = _BYTE_CODE[self.data[within + np.repeat(starts, lengths)]] * powers[within]
        return mix(np.add.reduceat(coded, before))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string array into blocks. A null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, last - first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def shingles(words: np.ndarray, owner: np.ndarray, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words and the text of each. A text with
    fewer words has one shingle of all its words, one without words none."""
    place = mix(np.arange(1, length + 1, dtype=np.uint64))
    full = max(len(words) - length + 1, 0)
    inside = owner[:full] == owner[length - 1 :] if full else np.zeros(0, bool)
    hashed = np.zeros(full, np.uint64)
    for k in range(length if full else 0):
        hashed += mix(words[k : k + full] + place[k])
    found, of = hashed[inside], owner[:full][inside]
    short_texts, begin, count = np.unique(owner, return_index=True, return_counts=True)
    few = count < length
    short = np.zeros(int(few.sum()), np.uint64)
    for k in range(length - 1):
        holds = count[few] > k
        short[holds] += mix(words[begin[few][holds] + k] + place[k])
    return mix(np.concatenate([found, short])), np.concatenate([of, short_texts[few]])
