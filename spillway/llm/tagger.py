"""Tagging characters with a bidirectional LSTM and a conditional random field.

Two LSTMs read a window of characters, one from each side. Their states score the
tags of each character, and learned transition scores join the tags to spans: tag
0 is no span, 1 + 2k begins one of kind k, and 2 + 2k goes on with it.

Everything is numpy over many windows at once. ``ids`` are always time-major:
characters x windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Characters are ASCII codes; all letters beyond ASCII are one, other characters too.
LETTER, OTHER, PADDING = 128, 129, 130
CHARACTERS = 131

STATES = 24


@dataclass
class Tagger:
    """Weights by name. ``in_*`` holds what each character adds to the gates."""

    weights: dict[str, np.ndarray]
    tags: int


def character_ids(texts: list[str], width: int) -> np.ndarray:
    """The characters of ``texts``, padded to ``width``."""
    ids = np.full((len(texts), width), PADDING)
    for row, text in enumerate(texts):
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
        if len(codes) and codes.max() > 127:
            letters = np.fromiter(map(str.isalpha, text), bool, len(text))
            codes = np.where(codes < 128, codes, np.where(letters, LETTER, OTHER))
        ids[row, :len(codes)] = codes
    return ids.T


def new_tagger(kinds: int, seed: int) -> Tagger:
    rng, tags = np.random.default_rng(seed), 1 + 2 * kinds
    shapes = {"in_f": (CHARACTERS, 4 * STATES), "in_b": (CHARACTERS, 4 * STATES), "own_f": (STATES, 4 * STATES),
              "own_b": (STATES, 4 * STATES), "out": (2 * STATES, tags), "bias": (1, tags), "next": (tags, tags)}
    weights = {name: (rng.standard_normal(shape) * 0.2).astype(np.float32) for name, shape in shapes.items()}
    for name in ("in_f", "in_b"):
        weights[name][:, STATES:2 * STATES] += 1  # remember at first
    return Tagger(weights, tags)


def may_follow(tags: int) -> np.ndarray:
    """Whether the tag of a column may follow that of a row: a span goes on only
    after a tag of its own kind."""
    allowed = np.ones((tags, tags), np.float32)
    for inside in range(2, tags, 2):
        allowed[:, inside] = 0
        allowed[[inside - 1, inside], inside] = 1
    return allowed


def _read(ids: np.ndarray, given: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, ...]:
    """States, gates (input, forget, output, new) and cells of one LSTM."""
    steps, n = ids.shape
    states, cells = np.zeros((2, steps + 1, n, STATES), np.float32)
    gates = np.empty((steps, n, 4 * STATES), np.float32)
    for t in range(steps):
        gate = given[ids[t]] + states[t] @ own
        np.tanh(gate[:, 3 * STATES:], out=gate[:, 3 * STATES:])
        gate[:, :3 * STATES] = 1 / (1 + np.exp(-gate[:, :3 * STATES]))
        gates[t] = gate
        i, f, o, new = np.split(gate, 4, 1)
        cells[t + 1] = f * cells[t] + i * new
        states[t + 1] = o * np.tanh(cells[t + 1])
    return states, gates, cells


def _read_gradient(ids: np.ndarray, own: np.ndarray, run: tuple[np.ndarray, ...], above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``given`` and ``own``, from those of the states."""
    states, gates, cells = run
    by_gate = np.empty_like(gates)
    state = cell = np.zeros(states.shape[1:], np.float32)
    for t in reversed(range(len(ids))):
        i, f, o, new = np.split(gates[t], 4, 1)
        state = state + above[t]
        out = np.tanh(cells[t + 1])
        cell = cell + state * o * (1 - out ** 2)
        by_gate[t] = np.concatenate([cell * new * i * (1 - i), cell * cells[t] * f * (1 - f), state * out * o * (1 - o),
                                     cell * i * (1 - new ** 2)], 1)
        cell = cell * f
        state = by_gate[t] @ own.T
    flat = by_gate.reshape(-1, by_gate.shape[2])
    which = np.eye(CHARACTERS, dtype=np.float32)[ids.ravel()]
    return which.T @ flat, states[:-1].reshape(-1, STATES).T @ flat


def _scores(model: Tagger, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple, tuple]:
    w = model.weights
    ahead, back = _read(ids, w["in_f"], w["own_f"]), _read(ids[::-1], w["in_b"], w["own_b"])
    states = np.concatenate([ahead[0][1:], back[0][1:][::-1]], 2)
    return states @ w["out"] + w["bias"], states, ahead, back


def gradients(model: Tagger, ids: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """The mean negative log-likelihood of ``tags``, and its gradients."""
    w, (steps, n) = model.weights, ids.shape
    scores, states, ahead, back = _scores(model, ids)
    follow = np.exp(w["next"]) * may_follow(model.tags)
    top = scores.max(2, keepdims=True)
    likely = np.exp(scores - top)
    # Forward and backward sums, scaled to one at each step.
    before, scale, after = np.empty_like(likely), np.empty((steps, n, 1), np.float32), np.ones_like(likely)
    for t in range(steps):
        now = likely[t] * (before[t - 1] @ follow if t else 1)
        scale[t] = now.sum(1, keepdims=True)
        before[t] = now / scale[t]
    for t in reversed(range(steps - 1)):
        after[t] = (likely[t + 1] * after[t + 1] / scale[t + 1]) @ follow.T
    rows, columns = np.indices(ids.shape)
    loss = np.log(scale).sum() + top.sum() - scores[rows, columns, tags].sum() - w["next"][tags[:-1], tags[1:]].sum()
    by_score = before * after
    by_score[rows, columns, tags] -= 1
    pairs = np.einsum("tnj,tnk->jk", before[:-1], likely[1:] * after[1:] / scale[1:], optimize=True) * follow
    np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
    by_state = by_score @ w["out"].T
    found = {"out": states.reshape(-1, 2 * STATES).T @ by_score.reshape(-1, model.tags),
             "bias": by_score.sum((0, 1))[None], "next": pairs}
    found["in_f"], found["own_f"] = _read_gradient(ids, w["own_f"], ahead, by_state[:, :, :STATES])
    found["in_b"], found["own_b"] = _read_gradient(ids[::-1], w["own_b"], back, by_state[::-1, :, STATES:])
    return float(loss) / n, {name: g / n for name, g in found.items()}


def fit(model: Tagger, batches: Iterator[tuple[np.ndarray, np.ndarray]], turns: int, rate: float = 0.015) -> None:
    """Improve the weights over ``turns`` batches of ids and tags by Adam, with a
    rate that falls to nothing."""
    moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in model.weights.items()}
    for turn, (ids, tags) in enumerate(batches, 1):
        for name, g in gradients(model, ids, tags)[1].items():
            mean, spread = moments[name]
            mean += 0.1 * (g - mean)
            spread += 0.001 * (g ** 2 - spread)
            model.weights[name] -= rate * (1 - turn / (turns + 1)) * (mean / (1 - 0.9 ** turn)) / (np.sqrt(spread / (1 - 0.999 ** turn)) + 1e-6)


def best_tags(model: Tagger, ids: np.ndarray) -> np.ndarray:
    """The most probable tags of each window as a whole (Viterbi)."""
    scores = _scores(model, ids)[0]
    follow = np.where(may_follow(model.tags) > 0, model.weights["next"], -np.inf)
    best, came = scores[0], np.empty(scores.shape, np.int8)
    for t in range(1, len(ids)):
        ways = best[:, :, None] + follow
        came[t] = ways.argmax(1)
        best = ways.max(1) + scores[t]
    tags = np.empty(ids.shape, np.int64)
    tags[-1] = best.argmax(1)
    for t in range(len(ids) - 1, 0, -1):
        tags[t - 1] = came[t, np.arange(ids.shape[1]), tags[t]]
    return tags
