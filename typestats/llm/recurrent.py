"""A small gated recurrent network with a class-factored softmax, in numpy.

A word's code holds its class and its place there; the last place stands for all rare
words of the class.  The network reads a text's words one by one.  From its state it
gives the chances of the next class, and those of the places in that class.  A place has
one vector, by which it is both read and predicted.
Many texts run side by side, longest first, so that those still
running are always the first rows.  Texts pass in windows: the state goes on from
window to window, while gradients stop at a window's start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

UNITS = 16
PLACES = 32  # of a class: its most frequent words, and one for the rest
STEPS = 32  # of a window
TEXTS = 256  # trained side by side
RATE = 0.004

Weights = dict[str, np.ndarray]


def shapes(classes: int) -> dict[str, tuple[int, ...]]:
    return {
        "enter": (classes, 3 * UNITS),
        "repeat": (UNITS, 3 * UNITS),
        "leave": (UNITS, classes),
        "bias": (classes,),
        "places": (classes, PLACES, UNITS),
        "enter_place": (UNITS, 3 * UNITS),
        "place_bias": (classes, PLACES),
    }


def first_weights(log_shares: np.ndarray, log_place_shares: np.ndarray) -> Weights:
    """Small random weights, with the overall shares of classes, and of places in each, as bias."""
    random = np.random.default_rng(5)
    weights = {name: (random.normal(size=shape) * 0.1).astype(np.float32) for name, shape in shapes(len(log_shares)).items()}
    return weights | {"bias": log_shares.astype(np.float32), "place_bias": log_place_shares.astype(np.float32)}


def flat(weights: Weights) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def unflat(vector: np.ndarray, classes: int) -> Weights:
    out, at = {}, 0
    for name, shape in shapes(classes).items():
        size = int(np.prod(shape))
        out[name], at = vector[at : at + size].reshape(shape).astype(np.float32), at + size
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _step(w: Weights, h: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, ...]:
    """New state after the words of codes x, with what the backward pass needs."""
    entered = w["enter"][x // PLACES] + w["places"].reshape(-1, UNITS)[x] @ w["enter_place"]
    repeated = h @ w["repeat"]
    gates = _sigmoid(entered[:, : 2 * UNITS] + repeated[:, : 2 * UNITS])
    keep, reset = gates[:, :UNITS], gates[:, UNITS:]
    inner = repeated[:, 2 * UNITS :]
    new = np.tanh(entered[:, 2 * UNITS :] + reset * inner)
    return new + keep * (h - new), keep, reset, inner, new


def _side_by_side(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of texts ordered by position, and how many texts reach each; texts come longest first."""
    lengths = np.array([len(t) for t in texts])
    place = np.concatenate([np.arange(n) for n in lengths])
    running = np.bincount(place)
    return np.concatenate(texts)[np.argsort(place, kind="stable")], np.concatenate([[0], np.cumsum(running)]), running


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _by_class(codes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order that brings the codes of each class together, and where each class then lies."""
    classes = codes // PLACES
    order = np.argsort(classes, kind="stable")
    found, starts = np.unique(classes[order], return_index=True)
    return order, [(int(c), slice(a, b)) for c, a, b in zip(found, starts, [*starts[1:], len(codes)], strict=True)]


def _place_chances(w: Weights, states: np.ndarray, runs: list[tuple[int, slice]]) -> np.ndarray:
    """Log-probabilities of all places in the class that each row belongs to."""
    logits = np.empty((len(states), PLACES), np.float32)
    for c, rows in runs:
        logits[rows] = states[rows] @ w["places"][c].T + w["place_bias"][c]
    return _log_softmax(logits)


def log_likelihood(w: Weights, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of the codes of each whole text."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    codes, bounds, running = _side_by_side([texts[i] for i in order])
    total = np.zeros(len(texts))
    h = np.zeros((len(texts), UNITS), np.float32)
    for begin in range(0, len(running), STEPS):
        end = min(begin + STEPS, len(running))
        states = []
        for t in range(begin, end):
            h = h[: running[t]]
            states.append(h)
            h = _step(w, h, codes[bounds[t] : bounds[t + 1]])[0]
        targets = codes[bounds[begin] : bounds[end]]
        text = np.arange(len(targets)) - np.repeat(bounds[begin:end] - bounds[begin], running[begin:end])
        held = np.concatenate(states)
        for at in range(0, len(targets), 50_000):
            part = slice(at, at + 50_000)
            by_class, runs = _by_class(targets[part])
            states, codes_there = held[part][by_class], targets[part][by_class]
            rows = np.arange(len(states))
            chances = _log_softmax(states @ w["leave"] + w["bias"])[rows, codes_there // PLACES]
            chances += _place_chances(w, states, runs)[rows, codes_there % PLACES]
            total += np.bincount(text[part][by_class], chances, len(total))
    out = np.empty(len(texts))
    out[order] = total
    return out


def _gradients(w: Weights, h: np.ndarray, xs: list[np.ndarray]) -> tuple[Weights, np.ndarray]:
    """Gradients over one window and the state after it."""
    kept = []
    for x in xs:
        h = h[: len(x)]
        after = _step(w, h, x)
        kept.append((h, *after[1:]))
        h = after[0]
    states, codes = np.concatenate([k[0] for k in kept]), np.concatenate(xs)
    targets = codes // PLACES
    error = np.exp(_log_softmax(states @ w["leave"] + w["bias"]))
    error[np.arange(len(targets)), targets] -= 1
    error /= len(targets)
    to_states = error @ w["leave"].T
    gradients = {"leave": states.T @ error, "bias": error.sum(axis=0)}

    by_class, runs = _by_class(codes)
    sorted_states = states[by_class]
    error = np.exp(_place_chances(w, sorted_states, runs))
    error[np.arange(len(codes)), codes[by_class] % PLACES] -= 1
    error /= len(codes)
    gradients |= {name: np.zeros_like(w[name]) for name in ("places", "place_bias")}
    for c, rows in runs:
        gradients["places"][c] = error[rows].T @ sorted_states[rows]
        gradients["place_bias"][c] = error[rows].sum(axis=0)
        to_states[by_class[rows]] += error[rows] @ w["places"][c]

    entered, repeated = np.empty((2, len(targets), 3 * UNITS), np.float32)
    end, later = len(targets), np.zeros((0, UNITS), np.float32)
    for h_before, keep, reset, inner, new in reversed(kept):
        rows = slice(end - len(h_before), end)
        end = rows.start
        back = np.zeros_like(h_before)
        back[: len(later)] = later
        candidate = back * (1 - keep) * (1 - new * new)
        entered[rows, :UNITS] = back * (h_before - new) * keep * (1 - keep)
        entered[rows, UNITS : 2 * UNITS] = candidate * inner * reset * (1 - reset)
        entered[rows, 2 * UNITS :] = candidate
        repeated[rows, : 2 * UNITS] = entered[rows, : 2 * UNITS]
        repeated[rows, 2 * UNITS :] = candidate * reset
        later = back * keep + repeated[rows] @ w["repeat"].T + to_states[rows]
    gradients |= {"repeat": states.T @ repeated, "enter": np.zeros_like(w["enter"])}
    gradients["enter_place"] = w["places"].reshape(-1, UNITS)[codes].T @ entered
    entered = entered[by_class]
    read = (codes[by_class, None] % PLACES == np.arange(PLACES)).astype(np.float32)
    for c, rows in runs:
        gradients["enter"][c] = entered[rows].sum(axis=0)
        gradients["places"][c] += read[rows].T @ (entered[rows] @ w["enter_place"].T)
    return gradients, h


def _windows(texts: list[np.ndarray]) -> Iterator[tuple[bool, list[np.ndarray]]]:
    """Windows of texts that run side by side, with whether they start anew."""
    texts = sorted(texts, key=len, reverse=True)
    groups = [texts[i : i + TEXTS] for i in range(0, len(texts), TEXTS)]
    for k in np.random.default_rng(len(texts)).permutation(len(groups)):
        codes, bounds, running = _side_by_side(groups[k])
        for begin in range(0, len(running), STEPS):
            yield begin == 0, [codes[bounds[t] : bounds[t + 1]] for t in range(begin, min(begin + STEPS, len(running)))]


def train(w: Weights, texts: list[np.ndarray]) -> Weights:
    """One pass of Adam over the texts."""
    w = {name: value.copy() for name, value in w.items()}
    mean, square = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    h = np.zeros((0, UNITS), np.float32)
    for n, (anew, xs) in enumerate(_windows(texts), 1):
        h = np.zeros((len(xs[0]), UNITS), np.float32) if anew else h
        gradients, h = _gradients(w, h, xs)
        weight = min(1.0, sum(map(len, xs)) / 2000)  # few texts run to great lengths; their windows count less
        for name, g in gradients.items():
            g = np.clip(g * weight, -1, 1)
            mean[name] += 0.1 * (g - mean[name])
            square[name] += 0.001 * (g * g - square[name])
            w[name] -= RATE * weight * (mean[name] / (1 - 0.9**n)) / (np.sqrt(square[name] / (1 - 0.999**n)) + 1e-8)
    return w
