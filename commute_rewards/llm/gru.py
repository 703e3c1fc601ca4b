"""A small bidirectional gated recurrent network over bytes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PAD = 0


@dataclass
class ByteGRU:
    """Gated recurrent units with piecewise linear activations: gates clip to [0, 1], candidates to [-1, 1].

    Both directions share one batched layout: axis 0 is the direction, forward then backward.

    inputs (2, 256, 3H): what each byte adds to the reset, update and candidate gates, bias included
    recurrent (2, H, 3H), candidate_bias (2, 1, H), readout (2, H, C), bias (C,)
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    candidate_bias: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, hidden: int, classes: int, rng: np.random.Generator) -> ByteGRU:
        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = normal(2, 256, 3 * hidden, scale=0.2)
        inputs[:, :, : 2 * hidden] += 0.5
        return cls(
            inputs,
            normal(2, hidden, 3 * hidden, scale=0.5 * hidden**-0.5),
            np.zeros((2, 1, hidden), np.float32),
            normal(2, hidden, classes, scale=hidden**-0.5),
            np.zeros(classes, np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.candidate_bias, self.readout, self.bias]

    def _step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """One time step; symbols (2, B), state (2, B, H). Returns gates and the new state."""
        hidden = state.shape[2]
        given = np.stack([self.inputs[0][symbols[0]], self.inputs[1][symbols[1]]])
        carried = state @ self.recurrent
        gates = given[:, :, : 2 * hidden] + carried[:, :, : 2 * hidden]
        np.clip(gates, 0, 1, out=gates)
        reset, update = gates[:, :, :hidden], gates[:, :, hidden:]
        memory = carried[:, :, 2 * hidden :] + self.candidate_bias
        candidate = reset * memory
        candidate += given[:, :, 2 * hidden :]
        np.clip(candidate, -1, 1, out=candidate)
        new = state - candidate
        new *= update
        new += candidate
        return reset, update, memory, candidate, new

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Class logits of every position: windows (B, L) of bytes give (L, C, B).

        Features come before windows here, so that each numpy call works on long rows.
        """
        count, length = windows.shape
        hidden = self.recurrent.shape[1]
        columns = np.ascontiguousarray(windows.T).astype(np.intp)
        forward, backward = (np.ascontiguousarray(side.T) for side in self.inputs)
        recurrent = np.ascontiguousarray(self.recurrent.transpose(0, 2, 1))
        readout = np.ascontiguousarray(self.readout.transpose(0, 2, 1))
        candidate_bias = self.candidate_bias.transpose(0, 2, 1)

        state = np.zeros((2, hidden, count), np.float32)
        added = np.empty((2, 3 * hidden, count), np.float32)
        carried = np.empty_like(added)
        out = np.empty((length, len(self.bias), count), np.float32)
        out[:] = self.bias[:, None]
        for t in range(length):
            back = length - 1 - t
            forward.take(columns[t], axis=1, out=added[0], mode="clip")
            backward.take(columns[back], axis=1, out=added[1], mode="clip")
            np.matmul(recurrent, state, out=carried)
            gates, candidate = carried[:, : 2 * hidden], carried[:, 2 * hidden :]
            gates += added[:, : 2 * hidden]
            np.clip(gates, 0, 1, out=gates)
            candidate += candidate_bias
            candidate *= gates[:, :hidden]
            candidate += added[:, 2 * hidden :]
            np.clip(candidate, -1, 1, out=candidate)
            state -= candidate
            state *= gates[:, hidden:]
            state += candidate
            read = readout @ state
            out[t] += read[0]
            out[back] += read[1]
        return out

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all positions but padding, and its gradients through time."""
        count, length = windows.shape
        hidden = self.recurrent.shape[1]
        columns = np.ascontiguousarray(windows.T)
        state = np.zeros((2, count, hidden), np.float32)
        states, kept = [state], []
        for t in range(length):
            *gates, state = self._step(np.stack([columns[t], columns[length - 1 - t]]), state)
            kept.append(gates)
            states.append(state)
        forward = np.stack([s[0] for s in states[1:]])
        backward = np.stack([s[1] for s in states[:0:-1]])
        probabilities = softmax(forward @ self.readout[0] + backward @ self.readout[1] + self.bias)
        used = (columns != PAD).astype(np.float32)
        weight = used / max(used.sum(), 1)
        right = probabilities[:, np.arange(count), labels]
        loss = float(-(np.log(right + 1e-9) * weight).sum())
        error = probabilities
        error[:, np.arange(count), labels] -= 1
        error *= weight[:, :, None]

        to_inputs = np.zeros_like(self.inputs)
        to_recurrent = np.zeros_like(self.recurrent)
        to_candidate_bias = np.zeros_like(self.candidate_bias)
        to_readout = np.stack([np.einsum("tbh,tbc->hc", side, error) for side in (forward, backward)])
        reaching = np.stack([error @ self.readout[0].T, (error @ self.readout[1].T)[::-1]], axis=1)
        carried = np.zeros_like(state)
        for t in reversed(range(length)):
            reset, update, memory, candidate = kept[t]
            before = states[t]
            change = reaching[t] + carried
            by_candidate = change * (1 - update) * (np.abs(candidate) < 1)
            by_update = change * (before - candidate) * ((update > 0) & (update < 1))
            by_reset = by_candidate * memory * ((reset > 0) & (reset < 1))
            by_memory = by_candidate * reset
            upstream = np.concatenate([by_reset, by_update, by_memory], axis=2)
            carried = change * update + upstream @ self.recurrent.transpose(0, 2, 1)
            to_recurrent += before.transpose(0, 2, 1) @ upstream
            to_candidate_bias += by_memory.sum(1, keepdims=True)
            given = np.concatenate([by_reset, by_update, by_candidate], axis=2)
            np.add.at(to_inputs[0], columns[t], given[0])
            np.add.at(to_inputs[1], columns[length - 1 - t], given[1])
        return loss, [to_inputs, to_recurrent, to_candidate_bias, to_readout, error.sum((0, 1))]


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    out = np.exp(logits - logits.max(axis, keepdims=True))
    out /= out.sum(axis, keepdims=True)
    return out


def fit(
    windows: np.ndarray, counts: np.ndarray, labels: np.ndarray, classes: int, *,
    hidden: int = 8, steps: int = 300, batch: int = 256, rate: float = 0.02, seed: int = 7,
) -> ByteGRU:
    """Train by Adam on random windows (N, L) of bytes of random texts, with one label for each text.

    The windows follow each other in the order of their texts, each of which has as many as `counts` says.
    """
    rng = np.random.default_rng(seed)
    model = ByteGRU.random(hidden, classes, rng)
    firsts = np.cumsum(counts) - counts
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parameters()]
    for step in range(1, steps + 1):
        texts = rng.integers(0, len(counts), min(batch, len(windows)))
        chosen = firsts[texts] + rng.integers(0, counts[texts])
        _, gradients = model.gradients(windows[chosen], labels[texts])
        norm = np.sqrt(sum(float((g**2).sum()) for g in gradients))
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for parameter, gradient, (first, second) in zip(model.parameters(), gradients, moments, strict=True):
            gradient = gradient / max(norm, 1.0)
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            parameter -= pace * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model
