"""A small bidirectional gated recurrent network over bytes, in numpy.

Arrays have one column per window and one row per unit, so each step works on
long contiguous rows.  Gates use tanh(x / 2) / 2 + 1 / 2 for the sigmoid.
"""

from __future__ import annotations

import numpy as np

Array = np.ndarray


def _softmax(logits: Array) -> Array:
    e = np.exp(logits - logits.max(axis=-2, keepdims=True))
    return e / e.sum(axis=-2, keepdims=True)


class ByteTagger:
    """Gives each position of a window class probabilities from the bytes on both sides."""

    def __init__(self, classes: int, units: int = 8, seed: int = 0):
        random = np.random.default_rng(seed)
        make = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
        self.units = units
        #: By direction: input weights by byte, recurrent weights (update, reset, new) and output weights.
        self.weights = {f"{name}{d}": w for d in (0, 1) for name, w in (
            ("byte", make(3 * units, 256)), ("state", make(3 * units, units)), ("out", make(classes, units)))}
        self.weights["bias"] = np.zeros((classes, 1), np.float32)

    def _run(self, data: Array, d: int, keep: list | None = None) -> Array:
        """States of one direction, in reading order; ``keep`` gets what training needs."""
        h, w = self.units, self.weights
        state = np.zeros((h, data.shape[1]), np.float32)
        states = np.empty((len(data), h, data.shape[1]), np.float32)
        for t, byte in enumerate(data if d == 0 else data[::-1]):
            own, past = np.take(w[f"byte{d}"], byte, axis=1), w[f"state{d}"] @ state
            gates = np.tanh((own[:2 * h] + past[:2 * h]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            new = np.tanh(own[2 * h:] + gates[h:] * past[2 * h:])
            if keep is not None:
                keep.append((byte, state, gates, past[2 * h:], new))
            state = new + gates[:h] * (state - new)
            states[t] = state
        return states

    def probabilities(self, data: Array) -> Array:
        """``data``: bytes by position and window.  Returns them by position, class and window."""
        w = self.weights
        return _softmax(w["out0"] @ self._run(data, 0) + (w["out1"] @ self._run(data, 1))[::-1] + w["bias"])

    def gradients(self, data: Array, classes: Array) -> tuple[float, dict[str, Array]]:
        """Mean loss per position for windows of known class, and its gradients through time."""
        h, w, grads = self.units, self.weights, {}
        kept: tuple[list, list] = ([], [])
        states = [self._run(data, d, kept[d]) for d in (0, 1)]
        p = _softmax(w["out0"] @ states[0] + (w["out1"] @ states[1])[::-1] + w["bias"])
        columns = np.arange(data.shape[1])
        loss = float(-np.log(p[:, classes, columns] + 1e-9).mean())
        p[:, classes, columns] -= 1
        p /= data.size
        grads["bias"] = p.sum(axis=(0, 2))[:, None]
        for d in (0, 1):
            error = p if d == 0 else p[::-1]
            grads[f"out{d}"] = np.einsum("tcb,thb->ch", error, states[d])
            by_byte, by_state = np.zeros_like(w[f"byte{d}"]), np.zeros_like(w[f"state{d}"])
            back = np.zeros_like(states[d][0])
            for t in reversed(range(len(data))):
                byte, before, gates, past_new, new = kept[d][t]
                back = back + w[f"out{d}"].T @ error[t]
                update, reset = gates[:h], gates[h:]
                to_new = back * (1 - update) * (1 - new * new)
                to_gates = np.concatenate([back * (before - new), to_new * past_new]) * gates * (1 - gates)
                to_past = np.concatenate([to_gates, to_new * reset])
                by_state += to_past @ before.T
                np.add.at(by_byte.T, byte, np.concatenate([to_gates, to_new]).T)
                back = back * update + w[f"state{d}"].T @ to_past
            grads[f"byte{d}"], grads[f"state{d}"] = by_byte, by_state
        return loss, grads

    def train(self, windows: Array, classes: Array, steps: int, batch: int, rate: float, seed: int = 0) -> float:
        """Adam on random batches of ``windows`` (one per row); returns the last loss."""
        random, loss = np.random.default_rng(seed), 0.0
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            some = random.integers(0, len(windows), batch)
            loss, grads = self.gradients(windows[some].T, classes[some])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                m = moments[k]
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.01 * (g * g - m[1])
                scaled = m[0] / (1 - 0.9 ** step) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)
                self.weights[k] = (self.weights[k] - pace * scaled).astype(np.float32)
        return loss
