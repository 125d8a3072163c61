"""A linear-chain conditional random field over named features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: A labelled sequence: the features that hold at each place, and each place's label.
Labelled = tuple[Sequence[Sequence[str]], Sequence[int]]


class LinearChain:
    """Scores every place's labels by its features, and neighbouring labels by their pair."""

    def __init__(self, labels: int):
        self.weights: dict[str, np.ndarray] = {}
        self.steps = np.zeros((labels, labels))
        self.first = np.zeros(labels)

    def scores(self, places: Sequence[Sequence[str]]) -> np.ndarray:
        """One row of label scores for each place; unknown features score nothing."""
        out = np.zeros((len(places), len(self.first)))
        for row, features in zip(out, places, strict=True):
            for feature in features:
                if (weight := self.weights.get(feature)) is not None:
                    row += weight
        return out

    def decode(self, scores: np.ndarray) -> list[int]:
        """The best label sequence (Viterbi)."""
        best, back = self.first + scores[0], []
        for row in scores[1:]:
            paths = best[:, None] + self.steps
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        labels = [int(best.argmax())]
        for came_from in reversed(back):
            labels.append(int(came_from[labels[-1]]))
        return labels[::-1]

    @classmethod
    def trained(cls, sequences: Sequence[Labelled], labels: int, rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> LinearChain:
        """Maximise the likelihood of the labels by adaptive gradient steps, in a fixed random order."""
        chain, order = cls(labels), np.random.default_rng(1)
        seen: dict[str, np.ndarray] = {}
        seen_steps, seen_first = np.full((labels, labels), 1e-8), np.full(labels, 1e-8)
        for _ in range(rounds):
            for i in order.permutation(len(sequences)):
                places, truth = sequences[i]
                single, pairs = chain._marginals(chain.scores(places))
                slope = np.eye(labels)[list(truth)] - single
                for features, change in zip(places, slope, strict=True):
                    for feature in features:
                        weight = chain.weights.setdefault(feature, np.zeros(labels))
                        grown = seen.setdefault(feature, np.full(labels, 1e-8))
                        change_now = change - decay * weight
                        grown += change_now**2
                        weight += rate * change_now / np.sqrt(grown)
                steps = -pairs
                np.add.at(steps, (list(truth[:-1]), list(truth[1:])), 1)
                seen_steps += steps**2
                chain.steps += rate * steps / np.sqrt(seen_steps)
                seen_first += slope[0] ** 2
                chain.first += rate * slope[0] / np.sqrt(seen_first)
        return chain

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of the labels at each place, and expected counts of label pairs."""
        forth, back = np.empty_like(scores), np.zeros_like(scores)
        forth[0] = self.first + scores[0]
        for t in range(1, len(scores)):
            forth[t] = np.logaddexp.reduce(forth[t - 1][:, None] + self.steps, axis=0) + scores[t]
        for t in range(len(scores) - 2, -1, -1):
            back[t] = np.logaddexp.reduce(self.steps + scores[t + 1] + back[t + 1], axis=1)
        total = np.logaddexp.reduce(forth[-1])
        pairs = np.zeros_like(self.steps)
        for t in range(1, len(scores)):
            pairs += np.exp(forth[t - 1][:, None] + self.steps + scores[t] + back[t] - total)
        return np.exp(forth + back - total), pairs
