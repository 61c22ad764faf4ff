"""A log-bilinear language model over word classes, trained with noise-contrastive estimation in numpy.

The two words before a word predict its class: each context class has a
vector, scaled by its position, and their sum is compared with the vector of
every class. Since contexts are pairs of classes, one matrix product gives the
normaliser of every possible context at once, so scoring a token takes four
table lookups and its log-probability is exactly normalised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SIZE = 20  # numbers in a class vector
BATCH, NOISE = 1024, 32


@dataclass
class Bilinear:
    """Row c of ``rows`` holds class c's context vector, its target vector and its bias; ``scale`` one row per position."""

    rows: np.ndarray
    scale: np.ndarray

    @classmethod
    def start(cls, chances: np.ndarray, seed: int = 11) -> Bilinear:
        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, 0.12, (len(chances), 2 * SIZE))
        return cls(np.column_stack([vectors, np.log(chances)]).astype(np.float32), np.ones((2, SIZE), np.float32))

    @property
    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.rows[:, :SIZE], self.rows[:, SIZE: 2 * SIZE], self.rows[:, 2 * SIZE]

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of (class before, class), with the bias, and of (class before that, class); normalisers of both."""
        context, target, bias = self.parts
        near = (context * self.scale[0]) @ target.T + bias
        far = (context * self.scale[1]) @ target.T
        top_near, top_far = near.max(axis=1), far.max(axis=1)
        sums = np.exp(near - top_near[:, None]) @ np.exp(far - top_far[:, None]).T
        return near, far, np.log(np.maximum(sums, 1e-37)) + top_near[:, None] + top_far


def _add_rows(to: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """to[rows] += values, for repeated rows too."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    to[ordered[heads]] += np.add.reduceat(values[order], heads, axis=0)


def train(model: Bilinear, chances: np.ndarray, streams: Iterator[np.ndarray], rate: float = 0.04, seed: int = 3) -> tuple[Bilinear, int]:
    """One pass over streams of class ids (uint16); returns the trained copy and the number of tokens seen.

    Each batch of tokens is told apart from noise classes drawn evenly from ``chances``.
    Steps are scaled by each row's past gradients.
    """
    rng = np.random.default_rng(seed)
    rows, scale = model.rows.copy(), model.scale.copy()
    context, target, bias = rows[:, :SIZE], rows[:, SIZE: 2 * SIZE], rows[:, 2 * SIZE]
    past = np.full((len(rows), 2), 1e-2, np.float32)
    past_scale = np.float32(1.0)
    bound, offset = np.cumsum(chances), np.log(NOISE * chances).astype(np.float32)
    seen = 0
    for stream in streams:
        for at in range(2, len(stream), BATCH):
            now = stream[at: at + BATCH]
            before, earlier = stream[at - 1: at - 1 + len(now)], stream[at - 2: at - 2 + len(now)]
            seen += len(now)
            near, far, aim = context[before], context[earlier], target[now]
            hidden = near * scale[0] + far * scale[1]
            noise = np.searchsorted(bound, (np.arange(NOISE) + rng.random()) * (bound[-1] / NOISE)).clip(0, len(rows) - 1)
            pull = 1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, aim) + bias[now] - offset[now]))
            push = -1 / (1 + np.exp(-(hidden @ target[noise].T + (bias - offset)[noise])))
            back = pull[:, None] * aim + push @ target[noise]
            change = np.zeros_like(rows)
            _add_rows(change[:, SIZE:], now, np.column_stack([pull[:, None] * hidden, pull]))
            np.add.at(change[:, SIZE: 2 * SIZE], noise, push.T @ hidden)
            np.add.at(change[:, 2 * SIZE], noise, push.sum(axis=0))
            _add_rows(change[:, :SIZE], before, back * scale[0])
            _add_rows(change[:, :SIZE], earlier, back * scale[1])
            turn = np.stack([(back * near).sum(axis=0), (back * far).sum(axis=0)])
            past[:, 0] += (change[:, :SIZE] ** 2).mean(axis=1)
            past[:, 1] += (change[:, SIZE:] ** 2).mean(axis=1)
            past_scale += (turn ** 2).mean()
            context += rate * change[:, :SIZE] / np.sqrt(past[:, :1])
            rows[:, SIZE:] += rate * change[:, SIZE:] / np.sqrt(past[:, 1:])
            scale += 0.1 * rate * turn / np.sqrt(past_scale)
    return Bilinear(rows, scale), seen
