"""A small bidirectional LSTM that labels every item of a sequence 0 or 1, in numpy.

Each item comes as two bags of feature numbers (their embeddings are averaged)
and a few plain values. Sequences of a batch are padded to the longest one;
padding leaves the state as it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Params = dict[str, np.ndarray]


@dataclass
class Items:
    """Items of many sequences: ``sizes`` items each, in order. A bag is (feature numbers, their count per item)."""

    sizes: np.ndarray
    bags: tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    values: np.ndarray


def new_params(rng: np.random.Generator, features: tuple[int, int], widths: tuple[int, int], values: int,
               hidden: int) -> Params:
    d = sum(widths) + values
    p = {f"bag{k}": rng.normal(0, 0.3, (n, w)) for k, (n, w) in enumerate(zip(features, widths))}
    for side in ("ahead", "back"):
        p[side] = rng.normal(0, (d + hidden) ** -0.5, (d + hidden + 1, 4 * hidden))
        p[side][-1, hidden:2 * hidden] = 1  # remember by default
    p["out"] = rng.normal(0, hidden**-0.5, 2 * hidden + 1)
    return p


def _means(table: np.ndarray, bag: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    numbers, counts = bag
    sums = np.zeros((len(counts), table.shape[1]))
    some = counts > 0
    if len(numbers):
        sums[some] = np.add.reduceat(table[numbers], (np.cumsum(counts) - counts)[some])
    return sums / np.maximum(counts, 1)[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _run(w: np.ndarray, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states over (time, sequence, value) inputs, and what the way back needs."""
    n = w.shape[1] // 4
    h = c = np.zeros((x.shape[1], n))
    ones, states, steps = np.ones((x.shape[1], 1)), [], []
    for xt, m in zip(x, mask[:, :, None]):
        joined = np.hstack([xt, h, ones])
        gates = joined @ w
        i, f, o = (_sigmoid(gates[:, k * n:(k + 1) * n]) for k in range(3))
        g = np.tanh(gates[:, 3 * n:])
        before, c = c, np.where(m, f * c + i * g, c)
        t = np.tanh(c)
        h = np.where(m, o * t, h)
        states.append(h)
        steps.append((joined, i, f, o, g, before, t, m))
    return np.array(states), steps


def _run_back(w: np.ndarray, steps: list, d_states: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the weights and of the inputs."""
    dw, dx, dh, dc = np.zeros_like(w), [], 0.0, 0.0
    for (joined, i, f, o, g, before, t, m), d in zip(reversed(steps), d_states[::-1]):
        d = d + dh
        dhm, dcm = d * m, dc * m + d * m * o * (1 - t * t)
        dgates = np.hstack([dcm * g * i * (1 - i), dcm * before * f * (1 - f), dhm * t * o * (1 - o), dcm * i * (1 - g * g)])
        dw += joined.T @ dgates
        dj = dgates @ w.T
        dx.append(dj[:, :width])
        dh, dc = d * ~m + dj[:, width:-1], dc * ~m + dcm * f
    return dw, np.array(dx[::-1])


def _forward(p: Params, items: Items):
    flat = np.hstack([_means(p["bag0"], items.bags[0]), _means(p["bag1"], items.bags[1]), items.values])
    sizes = items.sizes
    time = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = (time, np.repeat(np.arange(len(sizes)), sizes))
    x = np.zeros((int(sizes.max(initial=0)), len(sizes), flat.shape[1]))
    x[place] = flat
    mask = np.zeros(x.shape[:2], bool)
    mask[place] = True
    ahead, steps = _run(p["ahead"], x, mask)
    back, back_steps = _run(p["back"], x[::-1], mask[::-1])
    both = np.hstack([ahead[place], back[::-1][place], np.ones((len(flat), 1))])
    return _sigmoid(both @ p["out"]), (x, place, steps, back_steps, both)


def predict(p: Params, items: Items) -> np.ndarray:
    """Probability of label 1 for each item."""
    return _forward(p, items)[0] if items.sizes.sum() else np.array([])


def gradients(p: Params, items: Items, labels: np.ndarray) -> tuple[float, Params]:
    """Mean log loss over all items, and its gradient by each parameter."""
    score, (x, place, steps, back_steps, both) = _forward(p, items)
    loss = -np.log(np.where(labels == 1, score, 1 - score) + 1e-12).mean()
    d_score = (score - labels) / len(labels)
    n, width = p["ahead"].shape[1] // 4, x.shape[2]
    d_states = np.zeros((*x.shape[:2], 2 * n))
    d_states[place] = d_score[:, None] * p["out"][:-1]
    grads = {"out": both.T @ d_score}
    grads["ahead"], dx = _run_back(p["ahead"], steps, d_states[:, :, :n], width)
    grads["back"], dx_back = _run_back(p["back"], back_steps, d_states[::-1, :, n:], width)
    d_flat, at = (dx + dx_back[::-1])[place], 0
    for k, (numbers, counts) in enumerate(items.bags):
        table = p[f"bag{k}"]
        share = d_flat[:, at:at + table.shape[1]] / np.maximum(counts, 1)[:, None]
        grads[f"bag{k}"] = np.zeros_like(table)
        np.add.at(grads[f"bag{k}"], numbers, np.repeat(share, counts, axis=0))
        at += table.shape[1]
    return loss, grads


def train(p: Params, batches: list[tuple[Items, np.ndarray]], epochs: int, rate: float = 0.02) -> Params:
    """Adam over the batches, in their order."""
    first = {k: np.zeros_like(v) for k, v in p.items()}
    second = {k: np.zeros_like(v) for k, v in p.items()}
    step = 0
    for _ in range(epochs):
        for items, labels in batches:
            step += 1
            for k, g in gradients(p, items, labels)[1].items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                p[k] = p[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return p
