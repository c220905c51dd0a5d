"""Count phrases in memory: hash containers under a shallow trie of word numbers.

A phrase's first word leads to a container, a hash table of what follows it: the
numbers of up to three more words, packed into one key. A container that grows
too large bursts into one container for each next word. When the trie holds too
much, whole subtrees leave it as sorted runs of rows, the largest first, and
counting goes on; runs of the same phrase are added up later by whoever reads them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words of the longest phrase, and bits of a word's number within a key.
LONGEST = 4
WORD_BITS = 21
MOST_WORDS = (1 << WORD_BITS) - 1
#: Entries at which a container bursts, and at which the trie gives up subtrees.
BURST = 1 << 14
MOST_ENTRIES = 1 << 20
#: Entries that leave as one run, so that a small part of the trie is held twice.
RUN_ENTRIES = 1 << 16

_KEY_BITS = WORD_BITS * (LONGEST - 1)
_KEY = (1 << _KEY_BITS) - 1


class Container(dict):
    """Keys of following words and how often each was seen."""

    __slots__ = ()


class Branch(dict):
    """Children by the number of the next word."""

    def add(self, words: np.ndarray, keys: np.ndarray, counts: np.ndarray, burst: int) -> int:
        """Count phrases ordered by ``words``; returns the entries that are new."""
        new = 0
        cuts = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else words
        each_key, each_count = keys.tolist(), counts.tolist()
        for word, begin, end in zip(words[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(words)], strict=True):
            child = self.get(word)
            if isinstance(child, Branch):
                new += child.add(*_next_word(keys[begin:end]), counts[begin:end], burst)
                continue
            if child is None:
                child = self[word] = Container()
            new -= len(child)
            known = child.get
            for key, count in zip(each_key[begin:end], each_count[begin:end], strict=True):
                child[key] = known(key, 0) + count
            new += len(child)
            if len(child) > burst:
                _, held, seen = Branch({word: child}).entries()
                order = np.argsort(held)
                self[word] = Branch()
                self[word].add(*_next_word(held[order]), seen[order], burst)
        return new

    def entries(self) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """The words that lead to each key, the keys, and their counts."""
        flat = {word: child for word, child in self.items() if isinstance(child, Container)}
        sizes = np.fromiter(map(len, flat.values()), np.int64, len(flat))
        total = int(sizes.sum())
        found = [([np.repeat(np.fromiter(flat, np.int64, len(flat)), sizes)], np.fromiter(chain.from_iterable(flat.values()), np.int64, total), np.fromiter(chain.from_iterable(c.values() for c in flat.values()), np.int64, total))]
        for word, child in self.items():
            if word not in flat:
                before, keys, counts = child.entries()
                found.append(([np.full(len(keys), word), *before], keys, counts))
        depth = max(len(before) for before, _, _ in found)
        # Keys of a shallower container still hold the words that others have as branches.
        level = []
        for before, keys, counts in found:
            while len(before) < depth:
                word, keys = _next_word(keys)
                before = [*before, word]
            level.append((before, keys, counts))
        befores, keys, counts = zip(*level, strict=True)
        return [np.concatenate(words) for words in zip(*befores, strict=True)], np.concatenate(keys), np.concatenate(counts)

    def count(self) -> int:
        return sum(len(child) if isinstance(child, Container) else child.count() for child in self.values())


def _next_word(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> (_KEY_BITS - WORD_BITS), keys << WORD_BITS & _KEY


def packed(following: list[np.ndarray]) -> np.ndarray:
    """One key of up to three word numbers; number 0 stands for no word."""
    keys = np.zeros(len(following[0]), np.int64)
    for place, word in enumerate(following):
        keys |= word << (_KEY_BITS - WORD_BITS * (place + 1))
    return keys


class PhraseTrie:
    """Counts of phrases whose words are added to the trie's own list first."""

    def __init__(self, burst: int = BURST, most_entries: int = MOST_ENTRIES):
        self.burst, self.most_entries = burst, most_entries
        self.clear()

    def clear(self) -> None:
        self.root, self.size = Branch(), 0
        self.numbers: dict[int, int] = {}
        self.words, self.groups = [None], [None]

    def number(self, cell: int, word: str, group: str) -> None:
        """Give ``cell``, which stands for ``word`` within ``group``, the next number."""
        self.numbers[cell] = len(self.words)
        self.words.append(word)
        self.groups.append(group)

    def add(self, first: np.ndarray, keys: np.ndarray) -> None:
        order = np.lexsort((keys, first))
        first, keys = first[order], keys[order]
        new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (keys[1:] != keys[:-1]))) if len(first) else order
        self.size += self.root.add(first[new], keys[new], np.diff(np.append(new, len(first))), self.burst)

    def spill(self, keep: int) -> Iterator[pa.RecordBatch]:
        """Take subtrees out, the largest first, until at most ``keep`` entries remain."""
        sizes = {word: len(child) if isinstance(child, Container) else child.count() for word, child in self.root.items()} if self.size > keep else {}
        words, groups = (pa.array(names, pa.string()) for names in (self.words, self.groups)) if sizes else (None, None)
        leaving, entries = Branch(), 0
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= keep:
                break
            leaving[word] = self.root.pop(word)
            self.size -= sizes[word]
            entries += sizes[word]
            if entries >= RUN_ENTRIES:
                yield _run(leaving, words, groups)
                leaving, entries = Branch(), 0
        if leaving:
            yield _run(leaving, words, groups)


def _run(subtrees: Branch, words: pa.Array, groups: pa.Array) -> pa.RecordBatch:
    """``group``, ``phrase``, ``n`` ordered by phrase."""
    before, keys, counts = subtrees.entries()
    parts = before
    while len(parts) < LONGEST:
        word, keys = _next_word(keys)
        parts = [*parts, word]
    phrases = pc.binary_join_element_wise(*[words.take(pa.array(p)) for p in parts], " ", null_handling="skip")
    run = pa.RecordBatch.from_arrays([groups.take(pa.array(parts[0])), phrases, pa.array(counts)], ["group", "phrase", "n"])
    return run.sort_by([("group", "ascending"), ("phrase", "ascending")])
