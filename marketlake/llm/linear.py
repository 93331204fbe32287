"""Follow-the-regularised-leader training of sparse linear models, with elastic-net penalties."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Ftrl:
    """Per-coordinate FTRL-proximal learner for ``classes`` score columns over ``size`` features.

    ``l1`` sets weights of uninformative features to exactly zero, ``l2`` shrinks the others.
    The last feature is the intercept and is not penalised by ``l1``.
    """

    size: int
    classes: int = 1
    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    z: np.ndarray = field(init=False)
    n: np.ndarray = field(init=False)
    bounds: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.z = np.zeros((self.size + 1, self.classes))
        self.n = np.zeros((self.size + 1, self.classes))
        self.bounds = np.full((self.size + 1, 1), self.l1)
        self.bounds[-1] = 0

    def weights(self, index: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[index], self.n[index]
        over = np.maximum(np.abs(z) - self.bounds[index], 0)
        return -np.sign(z) * over / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def step(self, index: np.ndarray, gradient: np.ndarray) -> None:
        """Apply one gradient (one row per feature of ``index``, which holds no feature twice)."""
        old = self.n[index]
        new = old + gradient**2
        self.z[index] += gradient - (np.sqrt(new) - np.sqrt(old)) / self.alpha * self.weights(index)
        self.n[index] = new
