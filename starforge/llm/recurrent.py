"""A bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def new_weights(inputs: int, hidden: int, seed: int = 0) -> Weights:
    random = np.random.default_rng(seed)
    out = {}
    for way in ("f", "b"):
        out[f"W{way}"] = random.normal(0, inputs**-0.5, (inputs, 3 * hidden))
        out[f"U{way}"] = random.normal(0, hidden**-0.5, (hidden, 3 * hidden))
        out[f"c{way}"] = np.zeros(3 * hidden)
    out |= {"A": random.normal(0, (2 * hidden) ** -0.5, (2 * hidden, hidden)), "a": np.zeros(hidden), "v": random.normal(0, hidden**-0.5, hidden)}
    return {k: x.astype(np.float32) for k, x in (out | {"w": random.normal(0, 0.3, 2 * hidden), "o": np.zeros(1)}).items()}


def _run(x: np.ndarray, valid: np.ndarray, w: Weights, way: str, keep: list | None) -> np.ndarray:
    """States of one direction: steps x windows x hidden. x: steps x windows x inputs."""
    hidden = w[f"U{way}"].shape[0]
    h, out = np.zeros((x.shape[1], hidden), x.dtype), np.zeros((*x.shape[:2], hidden), x.dtype)
    fed = x @ w[f"W{way}"] + w[f"c{way}"]
    for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
        back = h @ w[f"U{way}"]
        gates = _sigmoid(fed[t, :, : 2 * hidden] + back[:, : 2 * hidden])
        reset, stay = gates[:, :hidden], gates[:, hidden:]
        new = np.tanh(fed[t, :, 2 * hidden :] + reset * back[:, 2 * hidden :])
        after = np.where(valid[t, :, None], new + stay * (h - new), h)
        if keep is not None:
            keep.append((t, h, back[:, 2 * hidden :], reset, stay, new))
        out[t] = h = after
    return out


def logits(x: np.ndarray, valid: np.ndarray, w: Weights, keep: dict | None = None) -> np.ndarray:
    """One number per window. x: steps x windows x inputs; valid: steps x windows, true where there is a word."""
    steps = {way: [] if keep is not None else None for way in "fb"}
    h = np.concatenate([_run(x, valid, w, way, steps[way]) for way in "fb"], 2)
    seen = np.tanh(h @ w["A"] + w["a"])
    weight = np.where(valid, seen @ w["v"], -1e9)
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = (weight[:, :, None] * h).sum(0)
    if keep is not None:
        keep |= {"steps": steps, "h": h, "seen": seen, "weight": weight, "pooled": pooled}
    return pooled @ w["w"] + w["o"]


def gradients(x: np.ndarray, valid: np.ndarray, w: Weights, label: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy of the windows and its gradient by every weight."""
    kept: dict = {}
    z = logits(x, valid, w, kept)
    loss = float(np.mean(np.logaddexp(0, z) - label * z))
    dz = ((_sigmoid(z) - label) / len(label)).astype(x.dtype)
    h, seen, weight = kept["h"], kept["seen"], kept["weight"]
    g = {"w": kept["pooled"].T @ dz, "o": dz.sum(keepdims=True)}
    dpooled = dz[:, None] * w["w"]
    dh = weight[:, :, None] * dpooled
    along = (h * dpooled).sum(2)
    dweight = weight * (along - (weight * along).sum(0))
    dseen = dweight[:, :, None] * w["v"] * (1 - seen**2)
    g |= {"v": (dweight[:, :, None] * seen).sum((0, 1)), "a": dseen.sum((0, 1)), "A": np.einsum("tni,tnj->ij", h, dseen, optimize=True)}
    dh = dh + dseen @ w["A"].T
    hidden = w["Uf"].shape[0]
    for i, way in enumerate("fb"):
        U, carry = w[f"U{way}"], np.zeros_like(dh[0, :, :hidden])
        dfed = np.zeros((*x.shape[:2], 3 * hidden), x.dtype)
        dU = np.zeros_like(U)
        for t, before, back, reset, stay, new in reversed(kept["steps"][way]):
            total = dh[t, :, i * hidden : (i + 1) * hidden] + carry
            here = valid[t, :, None]
            d = np.where(here, total, 0)
            dnew = d * (1 - stay) * (1 - new**2)
            dstay = d * (before - new) * stay * (1 - stay)
            dreset = dnew * back * reset * (1 - reset)
            dback = np.concatenate([dreset, dstay, dnew * reset], 1)
            dfed[t] = np.concatenate([dreset, dstay, dnew], 1)
            dU += before.T @ dback
            carry = np.where(here, d * stay, total) + dback @ U.T
        g |= {f"U{way}": dU, f"c{way}": dfed.sum((0, 1)), f"W{way}": np.einsum("tni,tnj->ij", x, dfed, optimize=True)}
    return loss, g


def train(x: np.ndarray, valid: np.ndarray, label: np.ndarray, hidden: int, epochs: int, batch: int = 256, rate: float = 0.01, seed: int = 0) -> Weights:
    """Fit the weights with Adam."""
    w, random = new_weights(x.shape[2], hidden, seed), np.random.default_rng(seed)
    first, second, n = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    for epoch in range(epochs):
        order = random.permutation(len(label))
        for a in range(0, len(order), batch):
            rows, n = order[a : a + batch], n + 1
            _, g = gradients(x[:, rows], valid[:, rows], w, label[rows])
            for k in w:
                step = g[k] + 1e-4 * w[k]
                first[k] = 0.9 * first[k] + 0.1 * step
                second[k] = 0.999 * second[k] + 0.001 * step**2
                w[k] = (w[k] - rate * (1 - epoch / epochs) * first[k] / (1 - 0.9**n) / (np.sqrt(second[k] / (1 - 0.999**n)) + 1e-8)).astype(np.float32)
    return w
