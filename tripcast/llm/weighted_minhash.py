"""Weighted MinHash signatures by dart throwing.

Every element owns a strip of a plane: its weight is the strip's height and
rank runs along it. A hash of the element scatters darts over the strip, one
per unit of area on average, always in the same places. A text keeps the darts
below its elements' weights; each dart names a coordinate of the signature,
and the dart of least rank takes it. Two texts agree in a coordinate with a
probability equal to their weighted Jaccard similarity. Only the first darts of
each element are ever thrown, so the work hardly depends on signature length.
"""

from __future__ import annotations

import numpy as np

from tripcast.llm.word_arrays import mix

_UNIT = 2.0**-53


def _uniform(hashed: np.ndarray) -> np.ndarray:
    return ((hashed >> np.uint64(11)).astype(np.float64) + 0.5) * _UNIT


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int, length: int) -> np.ndarray:
    """``texts`` x ``length`` signature; a text without elements gets zeros.

    ``elements`` are distinct within a text and ``weights`` are positive.
    """
    best = np.full(texts * length, np.iinfo(np.uint64).max, dtype=np.uint64)
    total = np.bincount(owner, weights, texts)
    reach = np.zeros(texts)
    missing = total > 0
    reach[missing] = length * (np.log(length) + 3) / total[missing]
    # A strip is thrown in bands of height one, so that a larger weight adds
    # darts and moves none.
    bands = np.ceil(weights).astype(np.int64)
    source = np.repeat(np.arange(len(elements)), bands)
    band = np.arange(len(source)) - np.repeat(np.cumsum(bands) - bands, bands)
    seeds = mix(elements[source] + band.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    height, text = weights[source] - band, owner[source]
    while missing.any():
        alive = np.flatnonzero(missing[text])
        state, rank = seeds[alive], np.zeros(len(alive))
        while len(alive):
            state = mix(state + np.uint64(0xE7037ED1A0B428DB))
            rank = rank - np.log(_uniform(state))
            near = rank <= reach[text[alive]]
            alive, state, rank = alive[near], state[near], rank[near]
            dart = mix(state ^ np.uint64(0x8EBC6AF09C88C6E3))
            hit = _uniform(mix(dart)) < height[alive]
            # Rank in the high half, the dart's identity in the low half.
            packed = rank[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | dart[hit] >> np.uint64(32)
            np.minimum.at(best, text[alive[hit]] * length + (dart[hit] % np.uint64(length)).astype(np.int64), packed)
        gaps = (best.reshape(texts, length) == np.iinfo(np.uint64).max).any(axis=1)
        missing &= gaps
        reach[missing] *= 2
    found = best.reshape(texts, length)
    found[total <= 0] = 0
    return found


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """Fold the coordinates of each of ``bands`` equal parts into one 64-bit key."""
    texts, length = signature.shape
    parts = signature.reshape(texts, bands, length // bands)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (texts, bands)).copy()
    for k in range(length // bands):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys
