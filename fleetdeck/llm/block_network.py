"""A small bidirectional LSTM that labels every item of a sequence, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Two LSTMs read a sequence from either end; each item gets a logit from both
    states.  Sequences come padded as (length, sequences, inputs) with a mask."""

    def __init__(self, inputs: int, hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights: dict[str, np.ndarray] = {"out": rng.normal(0, 0.2, 2 * hidden), "bias": np.zeros(1)}
        for side in ("forward", "backward"):
            self.weights[f"{side}_x"] = rng.normal(0, 1 / np.sqrt(32), (inputs, 4 * hidden))
            self.weights[f"{side}_h"] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))
            self.weights[f"{side}_b"] = np.concatenate([np.zeros(hidden), np.ones(hidden), np.zeros(2 * hidden)])

    def _run(self, side: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        h = c = np.zeros((x.shape[1], self.hidden))
        given = x @ self.weights[f"{side}_x"] + self.weights[f"{side}_b"]
        states, steps = np.zeros((*x.shape[:2], self.hidden)), []
        for t in range(len(x)) if side == "forward" else range(len(x) - 1, -1, -1):
            gates = given[t] + h @ self.weights[f"{side}_h"]
            i, f, o = np.split(_sigmoid(gates[:, : 3 * self.hidden]), 3, axis=1)
            g, keep = np.tanh(gates[:, 3 * self.hidden :]), mask[t][:, None]
            steps.append((t, h, c, i, f, o, g))
            c = keep * (f * c + i * g)
            h = keep * (o * np.tanh(c))
            states[t] = h
        return states, steps

    def logits(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = [self._run(side, x, mask)[0] for side in ("forward", "backward")]
        return np.concatenate(both, axis=2) @ self.weights["out"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all items."""
        runs = {side: self._run(side, x, mask) for side in ("forward", "backward")}
        both = np.concatenate([states for states, _ in runs.values()], axis=2)
        error = mask * (_sigmoid(both @ self.weights["out"] + self.weights["bias"]) - labels) / mask.sum()
        out = {"out": np.einsum("tb,tbh->h", error, both), "bias": np.array([error.sum()])}
        for k, (side, (_, steps)) in enumerate(runs.items()):
            above = error[:, :, None] * self.weights["out"][k * self.hidden : (k + 1) * self.hidden]
            given = np.zeros((*x.shape[:2], 4 * self.hidden))
            recurrent = np.zeros_like(self.weights[f"{side}_h"])
            dh = dc = np.zeros((x.shape[1], self.hidden))
            for t, h, c, i, f, o, g in reversed(steps):
                keep = mask[t][:, None]
                squashed = np.tanh(f * c + i * g)
                dh = keep * (dh + above[t])
                dc = keep * dc + dh * o * (1 - squashed**2)
                given[t] = np.concatenate(
                    [dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1
                )
                recurrent += h.T @ given[t]
                dh, dc = given[t] @ self.weights[f"{side}_h"].T, dc * f
            out |= {
                f"{side}_x": np.einsum("tbi,tbg->ig", x, given, optimize=True),
                f"{side}_h": recurrent, f"{side}_b": given.sum((0, 1)),
            }
        return out

    def fit(self, batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], epochs: int, rate: float = 0.01) -> None:
        """Adam over padded batches of (inputs, mask, labels)."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            for batch in batches:
                step += 1
                for k, slope in self.gradients(*batch).items():
                    slope = np.clip(slope, -1, 1)
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.001 * (slope**2 - square[k])
                    size = np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                    self.weights[k] -= rate * (1 - epoch / epochs) * mean[k] / (1 - 0.9**step) / size
