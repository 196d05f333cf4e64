"""A linear-chain conditional random field with two labels, good and bad, over the lines of texts.

A line's evidence is a sum of weights: one for each band of each measure of the
line itself, of the line before and of the line after. Four more weights say how
likely a label follows a label. Chains are handled side by side: step t updates
every text that has a line t.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from renewal_radar.llm.line_features import BANDS, WIDTH


@dataclass
class LineField:
    """Weights of the evidence for "bad", and of label pairs (row: label before, column: label after; 1 is bad)."""

    weights: np.ndarray
    follows: np.ndarray


def indexes(bands: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each line the numbers of the weights that apply to it; number 0 stands for "no such neighbour"."""
    n, measures = bands.shape
    own = bands.astype(np.int32) + np.arange(measures, dtype=np.int32) * WIDTH + 1
    span = measures * WIDTH
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = text[1:] == text[:-1]
    before[1:] = (own[:-1] + span) * same[:, None]
    after[:-1] = (own[1:] + 2 * span) * same[:, None]
    return np.concatenate([own, before, after], axis=1)


def new_weights() -> np.ndarray:
    return np.zeros(3 * len(BANDS) * WIDTH + 1)


def _steps(text: np.ndarray) -> list[np.ndarray]:
    """For each step t the indexes of all lines that are line t of their text, in order of text length."""
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else np.empty(0, np.int64)
    lengths = np.diff(np.r_[first, len(text)])
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    return [first[:k] + t for t, k in enumerate(active)]


def marginals(field: LineField, applies: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: for each line the probability of "bad", and the expected number of each label pair."""
    evidence = np.clip(field.weights[applies].sum(axis=1), -30, 30)
    local = np.stack([np.ones(len(text)), np.exp(evidence)], axis=1)
    local /= local.sum(axis=1, keepdims=True)
    pair = np.exp(field.follows)
    steps = _steps(text)
    ahead, back = local.copy(), np.ones_like(local)
    for t in range(1, len(steps)):
        now = steps[t]
        message = (ahead[now - 1] @ pair) * local[now]
        ahead[now] = message / message.sum(axis=1, keepdims=True)
    for t in range(len(steps) - 1, 0, -1):
        now = steps[t]
        message = (local[now] * back[now]) @ pair.T
        back[now - 1] = message / message.sum(axis=1, keepdims=True)
    both = ahead * back
    bad = both[:, 1] / both.sum(axis=1)
    counts = np.zeros((2, 2))
    if len(steps) > 1:
        now = np.concatenate(steps[1:])
        joint = ahead[now - 1][:, :, None] * pair[None] * (local[now] * back[now])[:, None, :]
        counts = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return bad, counts


def fit(applies: np.ndarray, text: np.ndarray, bad: np.ndarray, chained: bool, rounds: int = 150) -> LineField:
    """Weights that make the given line labels likely, by gradient steps with a small penalty on size."""
    field = LineField(new_weights(), np.zeros((2, 2)))
    same = text[1:] == text[:-1]
    before, after = bad[:-1][same].astype(int), bad[1:][same].astype(int)
    seen = np.bincount(before * 2 + after, minlength=4).reshape(2, 2)
    flat, n = applies.ravel(), max(len(text), 1)
    state = {k: np.zeros_like(v) for k, v in (("w1", field.weights), ("w2", field.weights), ("f1", seen + 0.0), ("f2", seen + 0.0))}
    for step in range(1, rounds + 1):
        chance, counts = marginals(field, applies, text)
        slope = np.bincount(flat, np.repeat(bad - chance, applies.shape[1]), len(field.weights)) / n - 1e-4 * field.weights
        slope[0] = 0
        parts = [("w", field.weights, slope)]
        if chained:
            parts.append(("f", field.follows, (seen - counts) / n - 1e-4 * field.follows))
        for key, values, g in parts:  # Adam
            one, two = state[key + "1"], state[key + "2"]
            one += 0.1 * (g - one)
            two += 0.01 * (g * g - two)
            values += 0.1 * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.99**step)) + 1e-8)
    return field
