"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words. A word's input is the sum of an embedding of the
word and the mean embedding of its character sequences, so that words never
seen in training still resemble others.
"""

from __future__ import annotations

import numpy as np
import xxhash

HIDDEN, INPUT, ROWS = 8, 16, 1 << 13
_GRAMS = (3, 5)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of words: one for each word, and those of its 3 and 5 byte sequences with their words' numbers."""
    own = np.array([xxhash.xxh32_intdigest(w) % ROWS for w in words], np.int64)
    marked = np.frombuffer(b"".join(b"<%b>" % w for w in words), np.uint8).astype(np.int64)
    lengths = np.array([len(w) + 2 for w in words], np.int64)
    owner, ends = np.repeat(np.arange(len(words), dtype=np.int32), lengths), np.repeat(np.cumsum(lengths), lengths)
    rows, owners = [], []
    for size in _GRAMS:
        n = max(len(marked) - size + 1, 0)
        code = np.full(n, size, np.int64)
        for j in range(size):
            code = (code * 1_000_003 + marked[j:j + n]) & 0xFFFFFFFFFF
        whole = np.arange(n) + size <= ends[:n]
        rows.append(((code ^ (code >> 17)) % ROWS)[whole].astype(np.int32))
        owners.append(owner[:n][whole])
    owners, rows = np.concatenate(owners), np.concatenate(rows)
    order = np.argsort(owners, kind="stable")
    return own, rows[order], owners[order]


def _sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``values`` that share a row number below ``n``."""
    order = np.argsort(rows, kind="stable")
    rows, out = rows[order], np.zeros((n, values.shape[1]), values.dtype)
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    out[rows[starts]] = np.add.reduceat(values[order], starts)
    return out


class Network:
    """Parameters by name, as float32 arrays."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)

        def start(*shape, scale):
            return draw.normal(0, scale, shape).astype(np.float32)

        self.p = {"words": start(ROWS, INPUT, scale=0.1), "grams": start(ROWS, INPUT, scale=0.3),
                  "W": start(INPUT, 6 * HIDDEN, scale=0.3), "c": np.zeros(6 * HIDDEN, np.float32),
                  "Uf": start(HIDDEN, 3 * HIDDEN, scale=0.3), "Ub": start(HIDDEN, 3 * HIDDEN, scale=0.3),
                  "v": start(2 * HIDDEN, scale=0.3), "w": start(2 * HIDDEN, scale=0.3), "b": np.zeros(1, np.float32)}

    def inputs(self, own: np.ndarray, rows: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Input vectors of words given by their :func:`features`."""
        starts = np.searchsorted(owners, np.arange(len(own)))
        count = np.bincount(owners, minlength=len(own))[:, None]
        return self.p["words"][own] + np.add.reduceat(self.p["grams"][rows], starts) / count

    def gates(self, x: np.ndarray) -> np.ndarray:
        """What words add to the gates of both directions; a last row stands for no word."""
        none = np.tile(np.repeat(np.array([30, 0, 0], np.float32), HIDDEN), 2)
        return np.vstack([x @ self.p["W"] + self.p["c"], none])

    def _direction(self, gates: np.ndarray, windows: np.ndarray, name: str, keep: list | None) -> np.ndarray:
        u, h, n = self.p[name], np.zeros((len(windows), HIDDEN), np.float32), HIDDEN
        out = np.empty((*windows.shape, HIDDEN), np.float32)
        for t in range(windows.shape[1]) if name == "Uf" else reversed(range(windows.shape[1])):
            a, hu = gates[windows[:, t]], h @ u
            zr = _sigmoid(a[:, :2 * n] + hu[:, :2 * n])
            z, r = zr[:, :n], zr[:, n:]
            c = np.tanh(a[:, 2 * n:] + r * hu[:, 2 * n:])
            if keep is not None:
                keep.append((t, h, z, r, c, hu[:, 2 * n:]))
            h = c + z * (h - c)
            out[:, t] = h
        return out

    def logits(self, gates: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """A logit for each window, a row of word numbers; number -1 is no word."""
        steps = {"Uf": None, "Ub": None} if keep is None else {"Uf": [], "Ub": []}
        half = 3 * HIDDEN
        h = np.concatenate([self._direction(gates[:, :half], windows, "Uf", steps["Uf"]),
                            self._direction(gates[:, half:], windows, "Ub", steps["Ub"])], 2)
        s = np.where(windows >= 0, h @ self.p["v"], np.float32(-1e9))
        a = np.exp(s - s.max(1, keepdims=True))
        a /= a.sum(1, keepdims=True)
        context = np.einsum("bt,bth->bh", a, h)
        if keep is not None:
            keep.update(steps=steps, h=h, a=a, context=context)
        return context @ self.p["w"] + self.p["b"]

    def gradients(self, own, rows, owners, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the cross entropy of ``labels`` over the windows."""
        x, keep, n = self.inputs(own, rows, owners), {}, HIDDEN
        gates = self.gates(x)
        error = ((_sigmoid(self.logits(gates, windows, keep)) - labels) / len(labels)).astype(np.float32)
        h, a = keep["h"], keep["a"]
        to_context = error[:, None] * self.p["w"]
        to_a = np.einsum("bth,bh->bt", h, to_context)
        to_s = a * (to_a - (a * to_a).sum(1, keepdims=True))
        to_h = a[:, :, None] * to_context[:, None] + to_s[:, :, None] * self.p["v"]
        grad = {"w": error @ keep["context"], "b": error.sum(keepdims=True), "v": np.einsum("bt,bth->h", to_s, h)}
        to_gates = np.zeros((*windows.shape, 6 * n), gates.dtype)
        for at, name in ((0, "Uf"), (1, "Ub")):
            u, du, back = self.p[name], np.zeros_like(self.p[name]), np.zeros((len(windows), n), np.float32)
            for t, before, z, r, c, hu in reversed(keep["steps"][name]):
                back = back + to_h[:, t, at * n:(at + 1) * n]
                dc = back * (1 - z) * (1 - c * c)
                dz, dr = back * (before - c) * z * (1 - z), dc * hu * r * (1 - r)
                into_u = np.concatenate([dz, dr, dc * r], 1)
                to_gates[:, t, at * 3 * n:(at + 1) * 3 * n] = np.concatenate([dz, dr, dc], 1)
                du += before.T @ into_u
                back = back * z + into_u @ u.T
            grad[name] = du
        read = windows >= 0
        to_gates = _sums(windows[read], to_gates[read], len(own))
        to_x = to_gates @ self.p["W"].T
        count = np.bincount(owners, minlength=len(own))[:, None]
        return grad | {"W": x.T @ to_gates, "c": to_gates.sum(0), "words": _sums(own, to_x, ROWS),
                       "grams": _sums(rows, (to_x / count)[owners], ROWS)}


class Adam:
    """Adam updates of a network's parameters."""

    def __init__(self, network: Network, rate: float):
        self.network, self.rate, self.steps = network, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in network.p.items()}
        self.square = {k: np.zeros_like(v) for k, v in network.p.items()}

    def step(self, grad: dict[str, np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, g in grad.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.network.p[k] -= (scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(np.float32)
