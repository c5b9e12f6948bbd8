"""A linear-chain conditional random field with two labels and binary features."""

from __future__ import annotations

import numpy as np


class ChainField:
    """Scores sequences of items, each a list of feature names, as label 0 or 1.

    ``weights`` maps a feature to how much it speaks for label 1; ``steps`` holds
    the score of each pair of neighbouring labels.
    """

    def __init__(self, weights: dict[str, float], bias: float, steps: list[list[float]]):
        self.weights, self.bias, self.steps = weights, bias, steps

    def decode(self, items: list[list[str]]) -> list[int]:
        """The most probable labels (Viterbi search). Unknown features don't count."""
        if not items:
            return []
        (aa, ab), (ba, bb) = self.steps
        zero, one, back = 0.0, 0.0, []
        for k, item in enumerate(items):
            own = self.bias + sum(self.weights.get(f, 0.0) for f in item)
            if k == 0:
                one = own
                continue
            back.append((int(one + ba > zero + aa), int(one + bb > zero + ab)))
            zero, one = max(zero + aa, one + ba), max(zero + ab, one + bb) + own
        labels = [int(one > zero)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def train(pages: list[tuple[list[list[str]], list[int]]], penalty: float = 0.02, turns: int = 120) -> ChainField:
    """Fit a field to labelled sequences by maximum likelihood with an L2 penalty.

    All sequences take part in each step of the Adam optimiser; forward and
    backward sums run over all of them at once.
    """
    pages = [(items, labels) for items, labels in pages if items]
    names = sorted({f for items, _ in pages for item in items for f in item})
    column = {f: k for k, f in enumerate(names)}
    count, longest = len(pages), max(len(items) for items, _ in pages)
    x = np.zeros((count, longest, len(names) + 1), np.float32)
    y = np.zeros((count, longest), int)
    real = np.zeros((count, longest), bool)
    for p, (items, labels) in enumerate(pages):
        for k, item in enumerate(items):
            x[p, k, [column[f] for f in item]] = 1
        x[p, : len(items), -1] = 1
        y[p, : len(items)], real[p, : len(items)] = labels, True
    flat = x[real]
    theta = np.zeros(len(names) + 5)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    follows = real[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & follows).sum() for b in (0, 1)] for a in (0, 1)])
    for turn in range(1, turns + 1):
        own = np.zeros((count, longest, 2))
        own[..., 1][real] = flat @ theta[:-4]
        steps = theta[-4:].reshape(2, 2)
        ahead = [own[:, 0]]
        for k in range(1, longest):
            moved = np.logaddexp.reduce(ahead[-1][:, :, None] + steps, axis=1) + own[:, k]
            ahead.append(np.where(real[:, k, None], moved, ahead[-1]))
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        behind, pairs = np.zeros((count, 2)), np.zeros((2, 2))
        chance = np.zeros((count, longest))
        for k in range(longest - 1, -1, -1):
            chance[:, k] = np.exp(ahead[k][:, 1] + behind[:, 1] - total)
            if k:
                inner = own[:, k] + behind
                both = np.exp(ahead[k - 1][:, :, None] + steps + inner[:, None, :] - total[:, None, None])
                pairs += both[real[:, k]].sum(0)
                behind = np.where(real[:, k, None], np.logaddexp.reduce(steps + inner[:, None, :], axis=2), behind)
        slope = np.concatenate([flat.T @ (y[real] - chance[real]), (seen - pairs).ravel()]) / count - penalty * theta / 10
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta += 0.1 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.999**turn)) + 1e-8)
    return ChainField(dict(zip(names, theta[:-5].tolist())), float(theta[-5]), theta[-4:].reshape(2, 2).tolist())
