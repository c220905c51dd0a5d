"""A skip-chain conditional random field over tokens, in numpy.

A token's label depends on its own features, on the labels of its neighbours,
and through skip links on the label of the next token that is equal or has the
same letters and digits, however far away. Marginals come from loopy message
passing over all links of many documents at once.
"""

from __future__ import annotations

import numpy as np

BUCKETS = 4_096


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class SkipChain:
    """``features`` are (token, feature) bucket numbers, ``links`` (from, to)
    pairs of tokens; each kind of link has a table of label affinities."""

    def __init__(self, labels: int):
        self.unary = np.zeros((BUCKETS, labels))
        self.links = np.zeros((2, labels, labels))

    def train(self, features: np.ndarray, links: list[np.ndarray], truth: np.ndarray, steps: int = 150, rate: float = 0.3) -> None:
        """Maximise the pseudo-likelihood, each label given its neighbours', by Adam-like steps."""
        count, labels = len(truth), self.unary.shape[1]
        known = np.eye(labels)[truth]
        square_u, square_l = np.full_like(self.unary, 1e-8), np.full_like(self.links, 1e-8)
        for _ in range(steps):
            score = self.unary[features].sum(axis=1)
            for table, pairs in zip(self.links, links, strict=True):
                np.add.at(score, pairs[:, 1], table[truth[pairs[:, 0]]])
                np.add.at(score, pairs[:, 0], table.T[truth[pairs[:, 1]]])
            error = (known - _softmax(score)) / max(count, 1)
            step = -1e-5 * self.unary
            for column in features.T:
                np.add.at(step, column, error)
            square_u = 0.9 * square_u + 0.1 * step**2
            self.unary += rate * step / np.sqrt(square_u + 1e-12)
            for n, pairs in enumerate(links):
                step = known[pairs[:, 0]].T @ error[pairs[:, 1]] + error[pairs[:, 0]].T @ known[pairs[:, 1]] - 1e-4 * self.links[n]
                square_l[n] = 0.9 * square_l[n] + 0.1 * step**2
                self.links[n] += 0.1 * rate * step / np.sqrt(square_l[n] + 1e-12)

    def marginals(self, features: np.ndarray, links: list[np.ndarray], rounds: int = 8) -> np.ndarray:
        """Label probabilities of each token."""
        local = self.unary[features].sum(axis=1)
        begin = np.concatenate([p[:, 0] for p in links] + [p[:, 1] for p in links])
        end = np.concatenate([p[:, 1] for p in links] + [p[:, 0] for p in links])
        tables = np.exp(np.concatenate([np.repeat(t[None], len(p), axis=0) for t, p in zip(self.links, links, strict=True)]))
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        half = len(begin) // 2
        back = np.concatenate([np.arange(half, 2 * half), np.arange(half)])
        messages = np.zeros((len(begin), local.shape[1]))
        for _ in range(rounds if len(begin) else 0):
            belief = local.copy()
            np.add.at(belief, end, messages)
            sent = _softmax(belief[begin] - messages[back])
            fresh = np.log(np.einsum("ei,eij->ej", sent, tables) + 1e-30)
            messages = (messages + fresh - fresh.max(axis=1, keepdims=True)) / 2
        np.add.at(local, end, messages)
        return _softmax(local)
