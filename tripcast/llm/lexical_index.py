"""A lexical index of documents: term lists, and hashed max-sketches over them.

A sketch is a row of 65,536 coordinates. Each term of a document falls on one of
them by its hash, and of the terms that meet there the largest number of
occurrences stays. A term's impact on a score grows with its occurrences, so a
coordinate bounds the impact of every term on it from above. Only coordinates
that are in use are stored, three bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tripcast.llm.word_arrays import Block, blocks

COORDINATES = 1 << 16
#: Occurrences from here on count as without end in a sketch.
MOST_STORED = 255

_TERM = np.zeros(256, dtype=bool)
_TERM[48:58] = _TERM[65:91] = _TERM[97:123] = _TERM[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

INDEX_SCHEMA = "doc_id long, n long, coordinates binary, peaks binary, terms binary, counts binary"


def text_terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a block in order, and the text of each. A term is
    a run of letters and digits, with every character beyond ASCII a letter;
    only A to Z have a lower case."""
    lower = Block(block.first, block.size, _LOWER[block.data], block.offsets)
    starts, ends = lower.runs(_TERM[lower.data])
    return lower.hashes(starts, ends), lower.owner(starts)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted ``keys`` begins."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def coordinate(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(48)).astype(np.uint16)


def binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary value a row, of ``lengths`` elements of ``values`` each."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def flat_column(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a binary column, and the row of each."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype) if data is not None and len(column) else np.zeros(0, dtype)
    return values, np.repeat(np.arange(len(column)), np.diff(offsets) // np.dtype(dtype).itemsize)


def index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``text`` -> a row of the index for each text with a term.

    Terms are ordered by hash, so coordinates, their first sixteen bits, are too.
    """
    for batch in batches:
        for block in blocks(batch.column("text")):
            terms, owner = text_terms(block)
            order = np.lexsort((terms, owner))
            terms, owner = terms[order], owner[order]
            first = _runs(terms, owner)
            n = np.bincount(owner, minlength=block.size)
            counts = np.diff(np.append(first, len(terms)))
            terms, owner = terms[first], owner[first]
            at = coordinate(terms)
            cell = _runs(at, owner) if len(at) else np.zeros(0, np.int64)
            peaks = np.minimum(np.maximum.reduceat(counts, cell), MOST_STORED) if len(at) else counts
            lengths, cells = np.bincount(owner, minlength=block.size), np.bincount(owner[cell], minlength=block.size)
            columns = [
                batch.column("doc_id").slice(block.first, block.size),
                pa.array(n),
                binary_column(at[cell], cells),
                binary_column(peaks.astype(np.uint8), cells),
                binary_column(terms, lengths),
                binary_column(counts.astype(np.int32), lengths),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "coordinates", "peaks", "terms", "counts"]).filter(pa.array(n > 0))
