"""A small bidirectional gated recurrent network with attention pooling.

Plain numpy: a forward pass for scoring and a backward pass for training.  A
window is a row of token numbers into a table of token inputs; -1 pads it.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 6


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def start_weights(inputs: int, hidden: int = HIDDEN, seed: int = 1) -> dict[str, np.ndarray]:
    rng = np.random.Generator(np.random.PCG64(seed))
    weights = {}
    for side in "fb":
        weights[f"input_{side}"] = rng.normal(0, inputs**-0.5, (inputs, 3 * hidden))
        weights[f"bias_{side}"] = np.zeros(3 * hidden)
        weights[f"state_{side}"] = rng.normal(0, hidden**-0.5, (hidden, 3 * hidden))
    weights["attention"] = rng.normal(0, 0.3, 2 * hidden)
    weights["output"] = rng.normal(0, 0.5, 2 * hidden)
    weights["offset"] = np.zeros(1)
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _run_side(weights: dict, side: str, tokens: np.ndarray, windows: np.ndarray, trace: list | None) -> np.ndarray:
    """States after every token, (steps, windows, hidden), in reading order."""
    n, steps = windows.shape
    state_weights = weights[f"state_{side}"]
    hidden = len(state_weights)
    given = tokens @ weights[f"input_{side}"] + weights[f"bias_{side}"]
    h = np.zeros((n, hidden), dtype=tokens.dtype)
    out = np.empty((steps, n, hidden), dtype=tokens.dtype)
    for t in range(steps) if side == "f" else reversed(range(steps)):
        at = windows[:, t]
        g, s = given[at], h @ state_weights
        gates = _sigmoid(g[:, :2 * hidden] + s[:, :2 * hidden])
        z, r = gates[:, :hidden], gates[:, hidden:]
        z[at < 0] = 1  # padding leaves the state as it is
        new = np.tanh(g[:, 2 * hidden:] + r * s[:, 2 * hidden:])
        if trace is not None:
            trace.append((t, h, z, r, new, s[:, 2 * hidden:]))
        h = new + z * (h - new)
        out[t] = h
    return out


def _pool(weights: dict, states: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    energy = states @ weights["attention"]
    energy[windows.T < 0] = -np.inf
    share = np.exp(energy - energy.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", share, states)
    return share, pooled, pooled @ weights["output"] + weights["offset"]


def score_windows(weights: dict, blocks: np.ndarray, padding: np.ndarray) -> np.ndarray:
    """Log-odds of every window of two neighbouring blocks of tokens.

    ``blocks`` is (step in block, input, block), ``padding`` (step, block).
    Attention only needs two numbers per state, so states are not kept."""
    half, _, n = blocks.shape
    energy, output = np.zeros((2, 2 * half, n - 1), dtype=np.float32)
    hidden = len(weights["state_f"])
    for k, side in enumerate("fb"):
        given = np.matmul(weights[f"input_{side}"].T, blocks) + weights[f"bias_{side}"][:, None]
        given[:, :2 * hidden] *= 0.5
        state_weights = weights[f"state_{side}"].T.copy()
        state_weights[:2 * hidden] *= 0.5
        heads = np.stack([weights["attention"], weights["output"]])[:, k * hidden:(k + 1) * hidden]
        h = np.zeros((hidden, n - 1), dtype=np.float32)
        for t in range(2 * half) if side == "f" else reversed(range(2 * half)):
            own = np.s_[..., :-1] if t < half else np.s_[..., 1:]
            g = given[t % half][own]
            s = state_weights @ h
            gates = s[:2 * hidden]
            gates += g[:2 * hidden]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            new = s[2 * hidden:]
            new *= gates[hidden:]
            new += g[2 * hidden:]
            np.tanh(new, out=new)
            z = np.maximum(gates[:hidden], padding[t % half][own])  # padding leaves the state as it is
            h -= new
            h *= z
            h += new
            both = heads @ h
            energy[t] += both[0]
            output[t] += both[1]
    energy -= 1e9 * np.concatenate([padding[:, :-1], padding[:, 1:]])
    share = np.exp(energy - energy.max(axis=0))
    return (share * output).sum(axis=0) / share.sum(axis=0) + weights["offset"]


def gradients(weights: dict, tokens: np.ndarray, windows: np.ndarray, target: np.ndarray,
              importance: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Weighted logistic loss of a batch of windows and its gradients."""
    # Batches draw windows from everywhere: give each a token table of its own.
    tokens, windows = tokens[windows].reshape(-1, tokens.shape[1]), np.where(
        windows < 0, -1, np.arange(windows.size).reshape(windows.shape))
    traces: dict[str, list] = {"f": [], "b": []}
    states = np.concatenate([_run_side(weights, s, tokens, windows, traces[s]) for s in "fb"], axis=2)
    share, pooled, score = _pool(weights, states, windows)
    total = importance.sum()
    loss = float((importance * (np.logaddexp(0, score) - target * score)).sum() / total)
    error = importance * (_sigmoid(score) - target) / total
    grads = {"output": pooled.T @ error, "offset": np.array([error.sum()])}
    d_pooled = error[:, None] * weights["output"]
    d_energy = share * (np.einsum("nh,tnh->tn", d_pooled, states) - (d_pooled * pooled).sum(axis=1))
    grads["attention"] = np.einsum("tn,tnh->h", d_energy, states)
    d_states = share[:, :, None] * d_pooled + d_energy[:, :, None] * weights["attention"]
    hidden = states.shape[2] // 2
    for k, side in enumerate("fb"):
        own = d_states[:, :, k * hidden:(k + 1) * hidden]
        state_weights = weights[f"state_{side}"]
        d_input = np.zeros_like(weights[f"input_{side}"])
        d_bias, d_state, back = np.zeros(3 * hidden), np.zeros_like(state_weights), 0
        for t, h, z, r, new, s in reversed(traces[side]):
            d_h = own[t] + back
            d_new = d_h * (1 - z) * (1 - new**2)
            d_z = d_h * (h - new) * z * (1 - z)
            d_r = d_new * s * r * (1 - r)
            at = windows[:, t]
            into = np.concatenate([d_z, d_r, d_new], axis=1)
            d_input += tokens[at].T @ into
            d_bias += into.sum(axis=0)
            into = np.concatenate([d_z, d_r, d_new * r], axis=1)
            d_state += h.T @ into
            back = d_h * z + into @ state_weights.T
        grads |= {f"input_{side}": d_input, f"bias_{side}": d_bias, f"state_{side}": d_state}
    return loss, grads


class Adam:
    """Adaptive gradient steps that change the weights in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.01):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g**2 - self.square[k])
            mean = self.mean[k] / (1 - 0.9**self.steps)
            self.weights[k] -= self.rate * mean / (np.sqrt(self.square[k] / (1 - 0.999**self.steps)) + 1e-8)
