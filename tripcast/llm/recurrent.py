"""A bidirectional gated recurrent network over bytes, in numpy.

One network reads a segment from its first byte, the other from its last. At
each byte both states together give the class probabilities. Gates use
x / (1 + |x|), which needs no exponential. Training is by backpropagation
through time with Adam.
"""

from __future__ import annotations

import numpy as np

SEGMENT = 64
HIDDEN = 4


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place."""
    scale = np.abs(x)
    scale += 1
    x /= scale
    return x


def _gate(x: np.ndarray) -> np.ndarray:
    x = _squash(x)
    x *= 0.5
    x += 0.5
    return x


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the second axis from the end."""
    e = np.exp(x - x.max(axis=-2, keepdims=True))
    e /= e.sum(axis=-2, keepdims=True)
    return e


class ByteTagger:
    """``classes`` probabilities for every byte of segments of ``SEGMENT`` bytes.

    Parameters have the direction as their first axis. Segments are the last
    axis of every array, so that each step runs along memory. The gates lie
    one after another: update, reset, candidate.
    """

    def __init__(self, classes: int, seed: int = 0):
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.parameters = {"input": draw(2, 3 * HIDDEN, 256), "state": draw(2, 3 * HIDDEN, HIDDEN), "out": draw(2, classes, HIDDEN), "bias": np.zeros(classes, np.float32)}

    def _read(self, text: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """Logits (position, class, segment) of ``text`` (segment, position)."""
        p = self.parameters
        count, length = text.shape
        logits = np.empty((length, len(p["bias"]), count), np.float32)
        logits[:] = p["bias"][:, None]
        steps = []
        for way, order in enumerate((range(length), range(length - 1, -1, -1))):
            state = np.zeros((HIDDEN, count), np.float32)
            for t in order:
                given = p["input"][way].take(text[:, t], axis=1)
                recurrent = p["state"][way] @ state
                given[: 2 * HIDDEN] += recurrent[: 2 * HIDDEN]
                update, reset = _gate(given[: 2 * HIDDEN]).reshape(2, HIDDEN, count)
                given[2 * HIDDEN :] += reset * recurrent[2 * HIDDEN :]
                candidate = _squash(given[2 * HIDDEN :])
                after = candidate - state
                after *= update
                after += state
                logits[t] += p["out"][way] @ after
                if keep:
                    steps.append((way, t, state, update, reset, candidate, recurrent[2 * HIDDEN :], after))
                state = after
        return logits, steps

    def probabilities(self, text: np.ndarray) -> np.ndarray:
        """Of each class at each byte: (position, class, segment)."""
        return _softmax(self._read(text)[0])

    def _gradients(self, text: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over all bytes; zero bytes are padding."""
        p = self.parameters
        logits, steps = self._read(text, keep=True)
        error = _softmax(logits)
        error[:, labels, np.arange(len(text))] -= 1
        error *= (text.T > 0)[:, None] / np.float32(max(1, int((text > 0).sum())))
        grads = {k: np.zeros_like(v) for k, v in p.items()}
        grads["bias"] = error.sum(axis=(0, 2))
        given = np.zeros((2, text.shape[1], 3 * HIDDEN, len(text)), np.float32)
        last = None
        for way, t, state, update, reset, candidate, recurrent, after in reversed(steps):
            if way != last:
                back, last = np.zeros_like(state), way
            grads["out"][way] += error[t] @ after.T
            back = back + p["out"][way].T @ error[t]
            d_candidate = back * update * (1 - np.abs(candidate)) ** 2
            d_update = back * (candidate - state) * 0.5 * (1 - np.abs(2 * update - 1)) ** 2
            d_reset = d_candidate * recurrent * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
            d_recurrent = np.concatenate([d_update, d_reset, d_candidate * reset])
            given[way, t] = np.concatenate([d_update, d_reset, d_candidate])
            grads["state"][way] += d_recurrent @ state.T
            back = back * (1 - update) + p["state"][way].T @ d_recurrent
        for way in range(2):
            for row in range(3 * HIDDEN):
                grads["input"][way, row] = np.bincount(text.T.ravel(), given[way, :, row].ravel(), 256)
        return grads

    def train(self, text: np.ndarray, labels: np.ndarray, steps: int = 800, batch: int = 128, rate: float = 0.02, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        square = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(text), batch)
            for name, grad in self._gradients(text[chosen], labels[chosen]).items():
                mean[name] += 0.1 * (grad - mean[name])
                square[name] += 0.01 * (grad * grad - square[name])
                scale = rate * min(1.0, 2 * (1 - step / (steps + 1)))
                self.parameters[name] -= scale * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
