"""A bidirectional LSTM in numpy that labels every item of a sequence yes or no.

An item is a set of hashed features of two kinds, whose learned vectors are averaged within each
kind, and a few numbers. Sequences of different lengths run side by side, longest first, without
padding: at each step only those that still have an item take part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Items:
    """Items of several sequences, one after the other."""

    lengths: np.ndarray  # items of each sequence
    features: list[tuple[np.ndarray, np.ndarray]]  # per kind: feature numbers, and how many each item has (one at least)
    numbers: np.ndarray  # item x number


@dataclass
class Steps:
    """The order in which one direction visits the items: all first ones, all second ones, and so on."""

    items: np.ndarray
    active: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray, backward: bool) -> Steps:
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        rows = np.concatenate([np.arange(n) for n in active])
        step = np.repeat(np.arange(len(active)), active)
        return cls(starts[rows] + (lengths[rows] - 1 - step if backward else step), active)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def segment_means(vectors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(vectors, np.cumsum(counts) - counts, axis=0) / counts[:, None]


class SequenceLabeller:
    """Weights by name, all 32-bit floats."""

    def __init__(self, sizes: tuple[int, ...], numbers: int, width: int = 12, hidden: int = 16, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        inputs = width * len(sizes) + numbers

        def start(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        # Features that training never meets keep a vector of zeros.
        self.weights = {f"kind{i}": np.zeros((size, width), dtype=np.float32) for i, size in enumerate(sizes)}
        for direction in ("forward", "backward"):
            self.weights[f"{direction}_in"], self.weights[f"{direction}_own"] = start(inputs, 4 * hidden), start(hidden, 4 * hidden)
            self.weights[f"{direction}_bias"] = np.repeat(np.array([0, 1, 0, 0], dtype=np.float32), hidden)
        self.weights["out"], self.weights["out_bias"] = start(2 * hidden, 1), np.zeros(1, dtype=np.float32)
        self.kinds, self.hidden = len(sizes), hidden

    def _inputs(self, items: Items) -> np.ndarray:
        means = [segment_means(self.weights[f"kind{i}"][numbers], counts) for i, (numbers, counts) in enumerate(items.features)]
        return np.hstack([*means, items.numbers]).astype(np.float32)

    def _run(self, direction: str, x: np.ndarray, steps: Steps) -> tuple[np.ndarray, list]:
        """The hidden state at every item, in the order of ``steps``, and what going back needs."""
        own, size = self.weights[f"{direction}_own"], self.hidden
        gates = x[steps.items] @ self.weights[f"{direction}_in"] + self.weights[f"{direction}_bias"]
        states, kept, place = np.empty((len(gates), size), dtype=np.float32), [], 0
        h = c = np.zeros((steps.active[0], size), dtype=np.float32)
        for n in steps.active:
            z = gates[place : place + n] + h[:n] @ own
            enter, keep, show = (sigmoid(z[:, i * size : (i + 1) * size]) for i in range(3))
            new = np.tanh(z[:, 3 * size :])
            before, earlier = c[:n], h[:n]
            c = keep * before + enter * new
            shown = np.tanh(c)
            h = show * shown
            states[place : place + n] = h
            kept.append((enter, keep, show, new, before, earlier, shown))
            place += n
        return states, kept

    def _scores(self, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict]:
        x = self._inputs(items)
        both, runs = np.empty((len(x), 2 * self.hidden), dtype=np.float32), {}
        for i, direction in enumerate(("forward", "backward")):
            steps = Steps.of(items.lengths, backward=bool(i))
            states, kept = self._run(direction, x, steps)
            both[steps.items, i * self.hidden : (i + 1) * self.hidden] = states
            runs[direction] = steps, kept
        return sigmoid(both @ self.weights["out"] + self.weights["out_bias"])[:, 0], both, x, runs

    def probabilities(self, items: Items) -> np.ndarray:
        """The probability of a yes for every item."""
        return self._scores(items)[0]

    def gradients(self, items: Items, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss; items labelled -1 don't count."""
        p, both, x, runs = self._scores(items)
        known = labels >= 0
        error = (np.where(known, p - labels, 0) / max(1, known.sum())).astype(np.float32)[:, None]
        out = {"out": both.T @ error, "out_bias": error.sum(axis=0)}
        back, size, dx = error @ self.weights["out"].T, self.hidden, np.zeros_like(x)
        for i, (direction, (steps, kept)) in enumerate(runs.items()):
            own = self.weights[f"{direction}_own"]
            own_gradient, dgates = np.zeros_like(own), np.empty((len(x), 4 * size), dtype=np.float32)
            dstates = back[steps.items, i * size : (i + 1) * size]
            dh, dc = np.zeros((steps.active[0], size), dtype=np.float32), np.zeros((steps.active[0], size), dtype=np.float32)
            place = len(x)
            for n, (enter, keep, show, new, before, earlier, shown) in zip(steps.active[::-1], kept[::-1], strict=True):
                place -= n
                toward = dstates[place : place + n] + dh[:n]
                cell = dc[:n] + toward * show * (1 - shown**2)
                dz = np.hstack([
                    cell * new * enter * (1 - enter), cell * before * keep * (1 - keep),
                    toward * shown * show * (1 - show), cell * enter * (1 - new**2),
                ])
                dgates[place : place + n] = dz
                own_gradient += earlier.T @ dz
                dh[:n], dc[:n] = dz @ own.T, cell * keep
            out[f"{direction}_own"], out[f"{direction}_bias"] = own_gradient, dgates.sum(axis=0)
            out[f"{direction}_in"] = x[steps.items].T @ dgates
            dx[steps.items] += dgates @ self.weights[f"{direction}_in"].T
        for i, (numbers, counts) in enumerate(items.features):
            table = self.weights[f"kind{i}"]
            width = table.shape[1]
            share = np.repeat(dx[:, i * width : (i + 1) * width] / counts[:, None], counts, axis=0)
            out[f"kind{i}"] = np.stack([np.bincount(numbers, column, len(table)) for column in share.T], axis=1).astype(np.float32)
        return out


class Adam:
    """Adaptive steps for all weights of a labeller."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g**2 - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.steps), self.square[k] / (1 - 0.999**self.steps)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
