"""A small bidirectional LSTM that computes CRF emission scores for windows of symbols.

The gates use hard (piecewise linear) sigmoid and tanh activations, which in NumPy cost a ninth as
much as the smooth versions. This makes it feasible to process every character of a corpus. The
last axis of every array is the batch axis, with one entry per window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from reeltone.llm import chain

DIRECTIONS = (1, -1)


@dataclass(frozen=True)
class BiLstm:
    """BiLSTM-CRF weights. ``gates`` and ``output`` hold one matrix per direction.

    Each ``gates`` matrix maps the previous hidden state, an embedding and a constant 1 (for the
    bias) to the input, forget and output gates and the candidate cell state.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_symbols: int,
        n_inputs: int,
        n_hidden: int,
        n_tags: int,
        rng: np.random.Generator,
    ) -> BiLstm:
        gates = rng.normal(0, 0.1, (2, 4 * n_hidden, n_hidden + n_inputs + 1))
        gates[:, :, -1] = np.repeat([0.5, 0.7, 0.5, 0.0], n_hidden)
        weights = (
            rng.normal(0, 0.3, (n_symbols, n_inputs)),
            gates,
            rng.normal(0, 0.5, (2, n_tags, n_hidden)),
            3.0 * (np.arange(n_tags)[:, None] == chain.OUTSIDE_TAG),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.gates, self.output, self.bias, self.transitions]

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Return the per-tag emission scores for ``symbols``, which has one row per time step."""
        scores = np.tile(self.bias, (len(symbols), 1, symbols.shape[1]))
        for dir_idx, direction in enumerate(DIRECTIONS):
            steps = self._steps(dir_idx, symbols[::direction])
            for score, (*_, hidden) in zip(scores[::direction], steps, strict=True):
                score += self.output[dir_idx] @ hidden
        return scores

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Compute the CRF loss and its gradients for :meth:`weights` by backpropagation through time."""
        activations, scores = [], self.bias
        for dir_idx, direction in enumerate(DIRECTIONS):
            steps = [
                [a.copy() for a in step]
                for step in self._steps(dir_idx, symbols[::direction])
            ]
            activations.append(
                [np.array(values) for values in zip(*steps, strict=True)]
            )
            scores = (
                scores + (self.output[dir_idx] @ activations[dir_idx][-1])[::direction]
            )
        loss, d_scores, d_transitions = chain.loss_and_gradients(
            scores, self.transitions, tags
        )

        d_gates, d_output, d_embedded = [], [], 0
        for dir_idx, direction in enumerate(DIRECTIONS):
            inputs, gates, cells, hidden = activations[dir_idx]
            d_hidden = self.output[dir_idx].T @ d_scores[::direction]
            d_preactivations, d_inputs = self._back_through_time(
                dir_idx, gates, cells, d_hidden
            )
            d_gates.append((d_preactivations @ inputs.swapaxes(1, 2)).sum(axis=0))
            d_output.append((d_scores[::direction] @ hidden.swapaxes(1, 2)).sum(axis=0))
            d_embedded += d_inputs[::direction]
        d_embedding = [
            np.bincount(symbols.ravel(), values.ravel(), len(self.embedding))
            for values in d_embedded.swapaxes(0, 1)
        ]
        d_bias = d_scores.sum(axis=(0, 2))[:, None]
        stacked = np.stack(d_embedding, axis=1), np.stack(d_gates), np.stack(d_output)
        return loss, [*stacked, d_bias, d_transitions]

    def _steps(
        self, dir_idx: int, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the inputs, gates, cell state and hidden state at each time step of one direction.

        The yielded arrays are reused buffers that the next step overwrites.
        """
        n_hidden = self.output.shape[2]
        n_windows = symbols.shape[1]
        inputs = np.ones((self.gates.shape[2], n_windows), self.gates.dtype)
        input_gate, forget_gate, output_gate, candidate = gates = np.empty(
            (4, n_hidden, n_windows), inputs.dtype
        )
        cell, hidden = np.zeros_like(gates[:2])
        for step in symbols:
            inputs[:n_hidden], inputs[n_hidden:-1] = (
                hidden,
                self.embedding.take(step, axis=0).T,
            )
            np.matmul(self.gates[dir_idx], inputs, out=gates.reshape(-1, n_windows))
            gates[:3].clip(0, 1, out=gates[:3])
            cell *= forget_gate
            cell += np.multiply(
                input_gate, candidate.clip(-1, 1, out=candidate), out=hidden
            )
            np.multiply(output_gate, cell.clip(-1, 1, out=hidden), out=hidden)
            yield inputs, gates, cell, hidden

    def _back_through_time(
        self, dir_idx: int, gates: np.ndarray, cells: np.ndarray, d_hidden: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the gate pre-activations and of the embedded symbols."""
        n_steps, n_hidden, n_windows = cells.shape
        input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        grads = np.stack([candidate, prev_cells, cells.clip(-1, 1), input_gate], axis=1)
        grads *= (gates > np.array([0, 0, 0, -1], gates.dtype)[:, None, None]) & (
            gates < 1
        )
        d_hidden_d_cell = output_gate * (np.abs(cells) < 1)
        recurrent_weights = self.gates[dir_idx][:, :n_hidden].T
        d_cell = 0
        d_next = 0
        for t in reversed(range(n_steps)):
            d_state = d_hidden[t] + d_next
            d_cell = d_cell + d_state * d_hidden_d_cell[t]
            grads[t] *= (d_cell, d_cell, d_state, d_cell)
            d_next = recurrent_weights @ grads[t].reshape(-1, n_windows)
            d_cell = d_cell * forget_gate[t]
        d_preactivations = grads.reshape(n_steps, -1, n_windows)
        return (
            d_preactivations,
            self.gates[dir_idx][:, n_hidden:-1].T @ d_preactivations,
        )
