"""A linear-chain conditional random field with two labels, for many texts at once.

With two labels, a forward or backward message is one number: the odds of
label 1. All chains take their next step together, so that Python's work grows
with the longest chain and not with the number of tokens. Long chains are cut
into blocks. A block starts its messages some tokens early; how many is worked
out from the transitions, such that the unknown start no longer matters.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
TOLERANCE = 1e-9


class Chains:
    """Where the chains (texts) of a batch of tokens begin and end, cut into blocks."""

    def __init__(self, first: np.ndarray):
        lengths = np.diff(first)
        blocks = -(-lengths // BLOCK)
        chain = np.repeat(np.arange(len(lengths)), blocks)
        self.begin = first[chain] + BLOCK * (np.arange(len(chain)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        self.end = np.minimum(self.begin + BLOCK, first[chain + 1])
        self.before, self.after = self.begin - first[chain], first[chain + 1] - self.end
        self.n = int(first[-1])
        self.starts = first[:-1][lengths > 0]


def _messages(odds: np.ndarray, begin: np.ndarray, length: np.ndarray, earlier: np.ndarray, step: int, a: np.ndarray) -> np.ndarray:
    """Message that reaches each token from the side where its chain begins; ``step`` is 1 or -1."""
    spread = abs(np.log(a[1, 1] * a[0, 0] / (a[0, 1] * a[1, 0])))
    need = int(np.ceil(np.log(TOLERANCE) / np.log(max(np.tanh(spread / 4), 1e-3))))
    early = np.minimum(earlier, need)
    message = np.ones(len(begin))

    def move(m: np.ndarray, at: np.ndarray) -> np.ndarray:
        r = odds[at] * m
        return (a[0, 1] + a[1, 1] * r) / (a[0, 0] + a[1, 0] * r)

    order = np.argsort(-early, kind="stable")
    counts = np.searchsorted(-early[order], -np.arange(early.max(initial=0) + 1), "right")
    for back in range(early.max(initial=0), 0, -1):
        rows = order[:counts[back]]
        message[rows] = move(message[rows], begin[rows] - step * back)
    order = np.argsort(-length, kind="stable")
    message, begin = message[order], begin[order]
    counts = np.searchsorted(-length[order], -np.arange(1, length.max(initial=0) + 1), "right")
    out = np.empty(len(odds))
    for t, n in enumerate(counts):
        at = begin[:n] + step * t
        out[at] = message[:n]
        message = move(message[:n], at)
    return out


def marginals(scores: np.ndarray, chains: Chains, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of label 1 for each token, and both messages. ``scores`` are log odds that a token itself has for label 1."""
    odds, a = np.exp(np.clip(scores, -30, 30)), np.exp(transitions)
    length = chains.end - chains.begin
    forward = _messages(odds, chains.begin, length, chains.before, 1, a)
    backward = _messages(odds, chains.end - 1, length, chains.after, -1, a.T)
    r = odds * forward * backward
    return r / (1 + r), forward, backward


def fit_chain(features: np.ndarray, labels: np.ndarray, first: np.ndarray, buckets: int, steps: int = 60, rate: float = 0.3,
              regularisation: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Weights of hashed features (tokens x kinds; the last weight is the bias) and transitions, by maximum likelihood."""
    chains = Chains(first)
    w, t = np.zeros(buckets + 1), np.zeros((2, 2))
    w[-1] = -3
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (w, t)]
    inner = np.ones(len(labels), bool)
    inner[chains.starts] = False
    now = np.flatnonzero(inner)
    seen = np.bincount(2 * labels[now - 1] + labels[now], minlength=4).reshape(2, 2)
    for k in range(1, steps + 1):
        scores = w[features].sum(axis=1) + w[-1]
        p, forward, backward = marginals(scores, chains, t)
        odds = np.exp(np.clip(scores, -30, 30))
        left, right, a = (odds * forward)[now - 1], (odds * backward)[now], np.exp(t)
        joint = np.stack([np.full(len(now), a[0, 0]), a[0, 1] * right, a[1, 0] * left, a[1, 1] * left * right])
        joint /= joint.sum(axis=0)
        error = p - labels
        slope = np.zeros(buckets + 1)
        for kind in features.T:
            slope[:-1] += np.bincount(kind, error, buckets)
        slope[-1] = error.sum()
        for x, g, (m, v) in zip((w, t), (slope / len(labels) + regularisation * w, (joint.sum(axis=1).reshape(2, 2) - seen) / len(labels)), moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x -= rate * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-8)
    return w.astype(np.float32), t
