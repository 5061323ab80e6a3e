"""A linear-chain conditional random field with two labels over the lines of texts, in numpy.

Lines are columns of feature values; a text is a range of lines.  With two
labels, messages along the chain are single log odds, so all texts of a group
advance together, one line at a time.
"""

from __future__ import annotations

import numpy as np


def _log_odds(x: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Odds for the next line's label from those of this one; ``pair``: weights from label to label."""
    return np.logaddexp(x + pair[1, 1], pair[0, 1]) - np.logaddexp(x + pair[1, 0], pair[0, 0])


class LineField:
    """Weights for features of a good line and for pairs of neighbouring labels."""

    def __init__(self, features: int):
        self.weights, self.pair = np.zeros(features), np.zeros((2, 2))

    def _messages(self, own: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds from the lines before and after each line."""
        order = np.argsort(-sizes, kind="stable")  # the longest first: texts still open stay in front
        begin, count = first[order], sizes[order]
        still = len(count) - np.cumsum(np.bincount(count))
        before, after = np.zeros(len(own)), np.zeros(len(own))
        for t, n in enumerate(still[1:], 1):
            at = begin[:n] + t
            before[at] = _log_odds(own[at - 1] + before[at - 1], self.pair)
            back = begin[:n] + count[:n] - 1 - t
            after[back] = _log_odds(own[back + 1] + after[back + 1], self.pair.T)
        return before, after

    def marginals(self, lines: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The probability that each line is good, given its whole text."""
        own = lines @ self.weights
        before, after = self._messages(own, first, sizes)
        return 1 / (1 + np.exp(-np.clip(own + before + after, -500, 500)))

    def train(self, lines: np.ndarray, good: np.ndarray, first: np.ndarray, sizes: np.ndarray,
              steps: int = 150, rate: float = 0.1, keep_small: float = 1e-3) -> None:
        """Gradient ascent on the likelihood of the labels ``good`` of all lines."""
        later = np.ones(len(lines), bool)
        later[first] = False
        now = np.flatnonzero(later)
        seen = np.array([[np.mean((good[now - 1] == a) & (good[now] == b)) if len(now) else 0.0 for b in (0, 1)]
                         for a in (0, 1)])
        square = [np.zeros_like(self.weights), np.zeros_like(self.pair)]
        for _ in range(steps):
            own = lines @ self.weights
            before, after = self._messages(own, first, sizes)
            p = 1 / (1 + np.exp(-np.clip(own + before + after, -500, 500)))
            left, right = own[now - 1] + before[now - 1], own[now] + after[now]
            joint = np.stack([self.pair[a, b] + a * left + b * right for a in (0, 1) for b in (0, 1)])
            joint = np.exp(joint - joint.max(axis=0)) if len(now) else np.ones((4, 1))
            expected = (joint / joint.sum(axis=0)).mean(axis=1).reshape(2, 2) if len(now) else seen
            steps_ = (lines.T @ (good - p) / len(lines) - keep_small * self.weights, seen - expected - keep_small * self.pair)
            for k, (w, g) in enumerate(zip((self.weights, self.pair), steps_)):
                square[k] += g * g
                w += rate * g / (np.sqrt(square[k]) + 1e-8)
