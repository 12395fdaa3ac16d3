"""A linear-chain conditional random field, trained and decoded with numpy."""

from __future__ import annotations

import numpy as np


class ChainModel:
    """Scores label sequences by per-word class weights and label-to-label weights.

    ``features`` maps a word class to the numbers of its active features.
    """

    def __init__(self, labels: list[str], n_features: int):
        self.labels = labels
        self.emit = np.zeros((n_features, len(labels)))
        self.move = np.zeros((len(labels), len(labels)))

    def fit(self, rows: list[tuple[list[list[int]], list[int]]], epochs: int = 150, rate: float = 0.3, decay: float = 2e-3) -> None:
        """Climb the likelihood of (features per word, labels) with adaptive steps; the same rows give the same model."""
        past_emit, past_move = np.full_like(self.emit, 1e-6), np.full_like(self.move, 1e-6)
        for _ in range(epochs):
            emit, move = -decay * self.emit, -decay * self.move
            for words, labels in rows:
                self._add_gradient(words, labels, emit, move)
            past_emit += emit**2
            past_move += move**2
            self.emit += rate * emit / np.sqrt(past_emit)
            self.move += rate * move / np.sqrt(past_move)

    def _add_gradient(self, words, labels, emit, move) -> None:
        scores = np.array([self.emit[w].sum(axis=0) for w in words])
        n = len(words)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, n):
            forward[t] += np.logaddexp.reduce(forward[t - 1][:, None] + self.move, axis=0)
        for t in range(n - 2, -1, -1):
            backward[t] = np.logaddexp.reduce(self.move + scores[t + 1] + backward[t + 1], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        belief = np.exp(forward + backward - total)
        for t, word in enumerate(words):
            emit[word] -= belief[t]
            emit[word, labels[t]] += 1
            if t:
                both = forward[t - 1][:, None] + self.move + scores[t] + backward[t] - total
                move -= np.exp(both)
                move[labels[t - 1], labels[t]] += 1

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Best labels (Viterbi) of a batch: ``scores`` is (sequences, words, labels), padded at the end with zeros.

        Padding may take any label, so it never changes the best labels before
        it as long as moves out of them are scored alike; callers pad with a
        class that is certain to lie outside.
        """
        count, length, _ = scores.shape
        back = np.zeros((length, count, len(self.labels)), dtype=np.int8)
        best = scores[:, 0]
        for t in range(1, length):
            reached = best[:, :, None] + self.move
            back[t] = reached.argmax(axis=1)
            best = reached.max(axis=1) + scores[:, t]
        out = np.empty((count, length), dtype=np.int8)
        out[:, -1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            out[:, t - 1] = back[t][np.arange(count), out[:, t]]
        return out
