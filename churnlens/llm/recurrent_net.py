"""A small gated recurrent network over word numbers, in NumPy.

The output softmax is factored: first the class of the next word, then the word in
its class. Numbers below ``WORDS`` are frequent words in order of frequency, and
``MEMBERS`` neighbours form a class; every number above stands for a whole class of
rare words, whose shares within the class the network leaves to the caller."""

from __future__ import annotations

import numpy as np

UNITS = 16
GROUPS = 16
MEMBERS = 16
WORDS = GROUPS * MEMBERS
SHAPES = 16
CLASSES = GROUPS + SHAPES
WINDOW = 32
NOTHING = -1
LANES = 2048

Parts = dict[str, np.ndarray]


def fresh(seed: int = 3) -> Parts:
    rng = np.random.default_rng(seed)
    shapes = {"input": (WORDS + SHAPES, 3 * UNITS), "state": (UNITS, 3 * UNITS), "classes": (UNITS, CLASSES),
              "class_bias": (CLASSES,), "words": (GROUPS, UNITS, MEMBERS), "word_bias": (GROUPS, MEMBERS)}
    return {k: (rng.normal(0, UNITS ** -0.5, s) if not k.endswith("bias") else np.zeros(s)).astype(np.float32)
            for k, s in shapes.items()}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def chosen_log_softmax(x: np.ndarray, chosen: np.ndarray, wanted: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of the chosen column of each row and, if wanted, the slopes of
    the loss by ``x``. States lie within one, so the exponentials stay small."""
    rows, shares = np.arange(len(x)), np.exp(x)
    sums = shares.sum(axis=1)
    logs = x[rows, chosen] - np.log(sums)
    if not wanted:
        return logs, None
    shares /= sums[:, None]
    shares[rows, chosen] -= 1
    return logs, shares


def advance(parts: Parts, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state after each lane has read a word, and the gates on the way."""
    entry, inner = parts["input"][word], state @ parts["state"]
    gates = sigmoid(entry[:, :2 * UNITS] + inner[:, :2 * UNITS])
    keep, reset = gates[:, :UNITS], gates[:, UNITS:]
    new = np.tanh(entry[:, 2 * UNITS:] + reset * inner[:, 2 * UNITS:])
    return new + keep * (state - new), keep, reset, new, inner[:, 2 * UNITS:]


def predict(parts: Parts, states: np.ndarray, words: np.ndarray, slopes: Parts | None = None) -> np.ndarray:
    """Natural log-probability of each word from the state before it. With ``slopes``,
    adds the loss's slopes to them and leaves those by the states in ``slopes["at"]``."""
    group = np.where(words < WORDS, words // MEMBERS, words - (WORDS - GROUPS)).astype(np.int16)
    logs, wrong = chosen_log_softmax(states @ parts["classes"] + parts["class_bias"], group, slopes is not None)
    total = logs.astype(np.float64)
    if slopes is not None:
        slopes["classes"] += states.T @ wrong
        slopes["class_bias"] += wrong.sum(axis=0)
        slopes["at"] = wrong @ parts["classes"].T
    for k in range(GROUPS):
        own = np.flatnonzero(group == k)
        logs, wrong = chosen_log_softmax(states[own] @ parts["words"][k] + parts["word_bias"][k],
                                         words[own] % MEMBERS, slopes is not None)
        total[own] += logs
        if slopes is not None:
            slopes["words"][k] += states[own].T @ wrong
            slopes["word_bias"][k] += wrong.sum(axis=0)
            slopes["at"][own] += wrong @ parts["words"][k].T
    return total


def learn(parts: Parts, windows: np.ndarray, memory: Parts, rate: float) -> float:
    """One Adam step on equally long windows, back through all their words. Places after
    the end of a text hold ``NOTHING`` and teach nothing. Returns the mean loss a word;
    ``memory`` keeps the running moments."""
    lanes, length = windows.shape
    wanted = windows.T.ravel()
    real = np.flatnonzero(wanted != NOTHING)
    windows = np.maximum(windows, 0)
    states, steps = [np.zeros((lanes, UNITS), np.float32)], []
    for t in range(length - 1):
        step = advance(parts, states[-1], windows[:, t])
        steps.append(step[1:])
        states.append(step[0])
    slopes = {k: np.zeros_like(v) for k, v in parts.items()}
    loss = -predict(parts, np.concatenate(states)[real], wanted[real], slopes).mean()
    by_state = np.zeros((length * lanes, UNITS), np.float32)
    by_state[real] = slopes.pop("at")
    by_state = by_state.reshape(length, lanes, UNITS)
    entries = np.empty((length - 1, lanes, 3 * UNITS), np.float32)
    back = by_state[-1]
    for t in range(length - 2, -1, -1):
        keep, reset, new, inner = steps[t]
        to_new = back * (1 - keep) * (1 - new * new)
        to_keep = back * (states[t] - new) * keep * (1 - keep)
        to_reset = to_new * inner * reset * (1 - reset)
        entries[t] = np.concatenate([to_keep, to_reset, to_new], axis=1)
        to_inner = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
        slopes["state"] += states[t].T @ to_inner
        back = back * keep + to_inner @ parts["state"].T + by_state[t]
    read, flat = windows[:, :-1].T.ravel(), entries.reshape(-1, 3 * UNITS)
    order = np.argsort(read, kind="stable")
    seen, first = np.unique(read[order], return_index=True)
    slopes["input"][seen] = np.add.reduceat(flat[order], first, axis=0)

    memory["steps"] = memory.get("steps", 0) + 1
    correct = (1 - 0.99 ** memory["steps"]) ** 0.5 / (1 - 0.9 ** memory["steps"])
    for k, slope in slopes.items():
        slope /= len(real)
        first, second = memory.setdefault(k, [np.zeros_like(slope), np.zeros_like(slope)])
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        parts[k] -= rate * correct * first / (np.sqrt(second) + 1e-7)
    return float(loss)


def log_likelihoods(parts: Parts, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of each whole text (an array of word numbers).

    Many texts run side by side in windows of ``WINDOW`` words; the state at the end of
    a window starts the next, so every word is predicted from all words before it."""
    totals = np.zeros(len(texts))
    by_length = np.argsort([-len(t) for t in texts], kind="stable")
    for first in range(0, len(texts), LANES):
        lanes = by_length[first:first + LANES]
        lengths = np.array([len(texts[i]) for i in lanes])
        words = np.concatenate([texts[i] for i in lanes])
        starts = np.cumsum(lengths) - lengths
        state = np.zeros((len(lanes), UNITS), np.float32)
        for begin in range(0, int(lengths[0]), WINDOW):
            active = int(np.searchsorted(-lengths, -begin))
            places = begin + np.arange(min(WINDOW, lengths[0] - begin))[:, None]
            block = words[starts[:active] + np.minimum(places, lengths[:active] - 1)]
            states = np.empty((*block.shape, UNITS), np.float32)
            state = state[:active]
            for t, read in enumerate(block):
                states[t] = state
                state = advance(parts, state, read)[0]
            step, lane = np.nonzero(places < lengths[:active])
            totals[lanes[:active]] += np.bincount(lane, predict(parts, states[step, lane], block[step, lane]), active)
    return totals
