"""A linear-chain conditional random field in numpy, over batches of short sequences.

A sequence is a list of steps; a step is a list of feature names. Features that
the model doesn't know count for nothing. Sequences of a batch are padded to the
longest and stepped through together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Sequence = list[list[str]]


class Chain(NamedTuple):
    """Weights of a fitted model: by feature and label, from label to label, and of the first label."""

    labels: list[str]
    features: dict[str, int]
    emit: np.ndarray
    move: np.ndarray
    first: np.ndarray


def _emissions(chain: Chain, batch: list[Sequence]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Label scores (sequence, step, label), lengths, and for every known feature its step's place and its row."""
    lengths = np.array([len(s) for s in batch])
    steps = max(lengths)
    places, rows = [], []
    for n, sequence in enumerate(batch):
        for t, names in enumerate(sequence):
            for name in names:
                row = chain.features.get(name)
                if row is not None:
                    places.append(n * steps + t)
                    rows.append(row)
    places, rows = np.array(places, np.int64), np.array(rows, np.int64)
    scores = np.zeros((len(batch) * steps, len(chain.labels)))
    np.add.at(scores, places, chain.emit[rows])
    return scores.reshape(len(batch), steps, -1), lengths, places, rows


def _forward_backward(chain: Chain, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each step, and the expected number of moves between labels by sequence."""
    n, steps, k = scores.shape
    push = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(chain.move)
    ahead, back = np.empty_like(push), np.ones_like(push)
    ahead[:, 0] = np.exp(chain.first) * push[:, 0]
    ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        ahead[:, t] = (ahead[:, t - 1] @ move) * push[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    moves = np.zeros((n, k, k))
    for t in range(steps - 2, -1, -1):
        inside = (t + 1 < lengths)[:, None]
        onward = push[:, t + 1] * back[:, t + 1]
        new = onward @ move.T
        back[:, t] = np.where(inside, new / new.sum(axis=1, keepdims=True), 1.0)
        both = ahead[:, t, :, None] * move * onward[:, None, :]
        moves += np.where(inside[..., None], both / both.sum(axis=(1, 2), keepdims=True), 0.0)
    marginal = ahead * back
    return marginal / marginal.sum(axis=2, keepdims=True), moves


def marginals(chain: Chain, batch: list[Sequence]) -> list[np.ndarray]:
    """Probability of each label (columns) at each step (rows) of every sequence."""
    if not batch:
        return []
    scores, lengths, _, _ = _emissions(chain, batch)
    found, _ = _forward_backward(chain, scores, lengths)
    return [m[:n] for m, n in zip(found, lengths)]


def viterbi(chain: Chain, batch: list[Sequence]) -> list[list[str]]:
    """The likeliest labels of every sequence as a whole."""
    if not batch:
        return []
    scores, lengths, _, _ = _emissions(chain, batch)
    n, steps, k = scores.shape
    best = chain.first + scores[:, 0]
    came = np.zeros((n, steps, k), np.int64)
    for t in range(1, steps):
        ways = best[:, :, None] + chain.move
        came[:, t] = ways.argmax(axis=1)
        best = np.where((t < lengths)[:, None], ways.max(axis=1) + scores[:, t], best)
    out = np.zeros((n, steps), np.int64)
    rows = np.arange(n)
    at = best.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        out[:, t] = at
        at = np.where(t < lengths, came[rows, t, at], at)
    return [[chain.labels[y] for y in row[:m]] for row, m in zip(out, lengths)]


def fit(sequences: list[Sequence], tags: list[list[str]], labels: list[str], steps: int = 200, l2: float = 0.01, rate: float = 0.2) -> Chain:
    """Fit a model by gradient ascent (Adam) on the penalised likelihood of labelled sequences."""
    names = {name: None for s in sequences for step in s for name in step}
    k = len(labels)
    chain = Chain(labels, {name: i for i, name in enumerate(names)}, np.zeros((len(names), k)), np.zeros((k, k)), np.zeros(k))
    if not sequences:
        return chain
    number = {y: i for i, y in enumerate(labels)}
    longest = max(map(len, sequences))
    truth = np.full((len(sequences), longest), -1)
    for n, row in enumerate(tags):
        truth[n, : len(row)] = [number[y] for y in row]
    _, lengths, places, rows = _emissions(chain, sequences)
    seen = (truth[..., None] == np.arange(k)).astype(float)
    seen_moves = np.einsum("ntk,ntl->kl", seen[:, :-1], seen[:, 1:])
    inside = (truth >= 0)[..., None]
    weights = [chain.emit, chain.move, chain.first]
    speed, size = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        scores = np.zeros((len(sequences) * longest, k))
        np.add.at(scores, places, chain.emit[rows])
        marginal, moves = _forward_backward(chain, scores.reshape(len(sequences), longest, k), lengths)
        missed = (seen - marginal) * inside
        up = [np.zeros_like(chain.emit), seen_moves - moves.sum(axis=0), missed[:, 0].sum(axis=0)]
        np.add.at(up[0], rows, missed.reshape(-1, k)[places])
        for w, g, m, v in zip(weights, up, speed, size):
            g = g - l2 * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return chain
