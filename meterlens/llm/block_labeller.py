"""A bidirectional LSTM in numpy that labels every element of a sequence with 0 or 1."""

from __future__ import annotations

import numpy as np

UNITS = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SequenceLabeller:
    """Inputs are projected once for all elements; only the recurrent part runs step by step, for all sequences together."""

    def __init__(self, width: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0] if shape[0] < 100 else 30), shape).astype(np.float32)
        self.weights = {"input": scale(width, 8 * UNITS), "bias": np.zeros(8 * UNITS, np.float32), "forward": scale(UNITS, 4 * UNITS),
                        "backward": scale(UNITS, 4 * UNITS), "output": scale(2 * UNITS, 1), "output_bias": np.zeros(1, np.float32)}
        self.weights["bias"][UNITS:2 * UNITS] = self.weights["bias"][5 * UNITS:6 * UNITS] = 1  # keep memory at first

    @staticmethod
    def _steps(first: np.ndarray, reverse: bool) -> list[np.ndarray]:
        """Elements that take each step together, longest sequences first."""
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), "right")
        begin = first[1:][order] - 1 if reverse else first[:-1][order]
        return [begin[:n] + (-t if reverse else t) for t, n in enumerate(active)]

    def _run(self, x: np.ndarray, recurrent: np.ndarray, steps: list[np.ndarray], keep: bool) -> tuple[np.ndarray, list]:
        out, kept = np.zeros((len(x), UNITS), np.float32), []
        h = c = np.zeros((len(steps[0]) if steps else 0, UNITS), np.float32)
        for at in steps:
            h, c = h[:len(at)], c[:len(at)]
            gates = x[at] + h @ recurrent
            i, f, o = (_sigmoid(gates[:, k * UNITS:(k + 1) * UNITS]) for k in range(3))
            g = np.tanh(gates[:, 3 * UNITS:])
            before, state = (h, c), f * c + i * g
            h, c = o * np.tanh(state), state
            out[at] = h
            if keep:
                kept.append((*before, i, f, o, g, c))
        return out, kept

    def _back(self, slope: np.ndarray, recurrent: np.ndarray, steps: list[np.ndarray], kept: list) -> tuple[np.ndarray, np.ndarray]:
        dx, dr = np.zeros((len(slope), 4 * UNITS), np.float32), np.zeros_like(recurrent)
        dh = dc = np.zeros((0, UNITS), np.float32)
        for at, (h, c, i, f, o, g, state) in zip(steps[::-1], kept[::-1]):
            grown = np.zeros((2, len(at), UNITS), np.float32)
            grown[0, :len(dh)], grown[1, :len(dc)] = dh, dc
            dh, dc = grown[0] + slope[at], grown[1]
            squashed = np.tanh(state)
            dc = dc + dh * o * (1 - squashed ** 2)
            gates = np.hstack([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)])
            dx[at] = gates
            dr += h.T @ gates
            dh, dc = gates @ recurrent.T, dc * f
        return dx, dr

    def label(self, projected: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Chance of label 1; ``projected`` is the inputs times the input weights."""
        w, x = self.weights, projected + self.weights["bias"]
        sides = [self._run(x[:, :4 * UNITS], w["forward"], self._steps(first, False), False)[0],
                 self._run(x[:, 4 * UNITS:], w["backward"], self._steps(first, True), False)[0]]
        return _sigmoid(np.hstack(sides) @ w["output"] + w["output_bias"])[:, 0]

    def fit(self, x: np.ndarray, y: np.ndarray, first: np.ndarray, epochs: int = 12, together: int = 16, rate: float = 0.01, seed: int = 0) -> None:
        """Adam on small groups of sequences."""
        rng, w, step = np.random.default_rng(seed), self.weights, 0
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in w.items()}
        for epoch in range(epochs):
            for group in np.array_split(rng.permutation(len(first) - 1), max(1, (len(first) - 1) // together)):
                rows = np.concatenate([np.arange(first[k], first[k + 1]) for k in group])
                inner = np.concatenate(([0], np.cumsum(first[group + 1] - first[group])))
                if not len(rows):
                    continue
                xs = x[rows].astype(np.float32)
                projected = xs @ w["input"] + w["bias"]
                ways = [(w[name], self._steps(inner, name == "backward"), slice(k * 4 * UNITS, (k + 1) * 4 * UNITS)) for k, name in enumerate(("forward", "backward"))]
                runs = [self._run(projected[:, part], r, steps, True) for r, steps, part in ways]
                hidden = np.hstack([run[0] for run in runs])
                error = ((_sigmoid(hidden @ w["output"] + w["output_bias"]) - y[rows, None]) / len(rows)).astype(np.float32)
                slope = error @ w["output"].T
                backs = [self._back(slope[:, k * UNITS:(k + 1) * UNITS], r, steps, runs[k][1]) for k, (r, steps, _) in enumerate(ways)]
                dx = np.hstack([b[0] for b in backs])
                slopes = {"input": xs.T @ dx, "bias": dx.sum(axis=0), "forward": backs[0][1], "backward": backs[1][1],
                          "output": hidden.T @ error, "output_bias": error.sum(axis=0)}
                step += 1
                for k, g in slopes.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w[k] -= rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-6)
