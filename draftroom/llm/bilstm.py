"""A small bidirectional LSTM in NumPy for binary sequence labelling.

Each item has a bag of hashed features (`names`), whose embeddings are summed, and a vector of
numeric features (`numbers`).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from draftroom.llm.batches import lengths_to_offsets, positions_within_runs

Weights = dict[str, np.ndarray]

_INPUT_SIZE = 32
_STATE_SIZE = 24


class Sequences(NamedTuple):
    """A batch of non-empty sequences, with their items concatenated."""

    lengths: np.ndarray
    numbers: np.ndarray
    bag_sizes: np.ndarray
    names: np.ndarray


def init_weights(n_names: int, n_numbers: int, seed: int) -> Weights:
    """Return initial weights. Embeddings start at zero, so unseen features have no effect."""
    rng = np.random.default_rng(seed)
    gate_bias = np.repeat([0, 1, 0, 0], _STATE_SIZE)
    weights = {
        "names": np.zeros((n_names, _INPUT_SIZE)),
        "numbers": rng.normal(0, 0.1, (n_numbers, _INPUT_SIZE)),
        "input": rng.normal(0, _INPUT_SIZE**-0.5, (2, _INPUT_SIZE, 4 * _STATE_SIZE)),
        "recurrent": rng.normal(
            0, _STATE_SIZE**-0.5, (2, _STATE_SIZE, 4 * _STATE_SIZE)
        ),
        "gate_bias": np.tile(gate_bias, (2, 1, 1)),
        "output": rng.normal(0, 0.1, 2 * _STATE_SIZE + _INPUT_SIZE),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over one batch, exposing each item's log-odds as `logits`.

    Arrays are indexed [step, direction, sequence]. The backward direction reads each sequence
    reversed, so padding comes last in both directions and never affects an item.
    """

    def __init__(self, weights: Weights, batch: Sequences):
        self._weights, self._batch = weights, batch
        seq_ids = np.repeat(np.arange(len(batch.lengths)), batch.lengths)
        positions = positions_within_runs(batch.lengths)
        steps = np.stack([positions, batch.lengths[seq_ids] - 1 - positions], axis=1)
        self._places = steps, np.arange(2), seq_ids[:, None]

        bag_sums = np.add.reduceat(
            weights["names"][batch.names], lengths_to_offsets(batch.bag_sizes)[:-1]
        )
        self._items = np.tanh(bag_sums + batch.numbers @ weights["numbers"])
        shape = (batch.lengths.max(), 2, len(batch.lengths))
        dtype = self._items.dtype
        self._inputs = np.zeros((*shape, _INPUT_SIZE), dtype)
        self._inputs[self._places] = self._items[:, None]

        self._gates = self._inputs @ weights["input"] + weights["gate_bias"]
        self._cells, self._states = np.zeros(
            (2, shape[0] + 1, *shape[1:], _STATE_SIZE), dtype
        )
        for t, gates in enumerate(self._gates):
            gates += self._states[t] @ weights["recurrent"]
            gates[..., :-_STATE_SIZE] = _sigmoid(gates[..., :-_STATE_SIZE])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            np.tanh(candidate, out=candidate)
            self._cells[t + 1] = forget_gate * self._cells[t] + input_gate * candidate
            self._states[t + 1] = output_gate * np.tanh(self._cells[t + 1])

        context = self._states[1:][self._places].reshape(len(seq_ids), -1)
        self._summary = np.hstack([context, self._items])
        self.logits = self._summary @ weights["output"]

    def gradients(self, d_logits: np.ndarray) -> Weights:
        """Compute weight gradients from the logit gradients using backpropagation through time."""
        weights, batch = self._weights, self._batch
        d_summary = d_logits[:, None] * weights["output"]
        d_states = np.zeros_like(self._states[1:])
        d_gates = np.empty_like(self._gates)
        d_states[self._places] = d_summary[:, :-_INPUT_SIZE].reshape(-1, 2, _STATE_SIZE)

        d_state = d_cell = 0
        for t in reversed(range(len(d_gates))):
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                self._gates[t]
            )
            cell_tanh = np.tanh(self._cells[t + 1])
            d_state = d_state + d_states[t]
            d_cell = d_cell + d_state * output_gate * (1 - cell_tanh**2)
            gate_grads = [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * self._cells[t] * forget_gate * (1 - forget_gate),
                d_state * cell_tanh * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ]
            np.concatenate(gate_grads, axis=-1, out=d_gates[t])
            d_state = d_gates[t] @ weights["recurrent"].mT
            d_cell = d_cell * forget_gate

        d_items = (d_gates @ weights["input"].mT)[self._places].sum(axis=1)
        d_sums = (d_items + d_summary[:, -_INPUT_SIZE:]) * (1 - self._items**2)
        d_embeddings = np.empty_like(weights["names"])
        for column, d_sum in zip(d_embeddings.T, d_sums.T, strict=True):
            column[:] = np.bincount(
                batch.names, np.repeat(d_sum, batch.bag_sizes), len(column)
            )
        return {
            "names": d_embeddings,
            "numbers": batch.numbers.T @ d_sums,
            "input": (self._inputs.mT @ d_gates).sum(axis=0),
            "recurrent": (self._states[:-1].mT @ d_gates).sum(axis=0),
            "gate_bias": d_gates.sum(axis=(0, 2))[:, None],
            "output": d_logits @ self._summary,
        }


def fit(
    batches: Sequence[tuple[Sequences, np.ndarray]],
    n_names: int,
    epochs: int,
    seed: int,
) -> Weights:
    """Minimise cross-entropy with Adam. Labels are 0, 1, or NaN for unlabelled items."""
    seen_ids = np.unique(np.concatenate([batch.names for batch, _ in batches]))
    weights = init_weights(len(seen_ids), batches[0][0].numbers.shape[1], seed)
    first_moments, second_moments = ({name: 0.0 for name in weights} for _ in range(2))
    rng = np.random.default_rng(seed)
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])

    for step, batch_index in enumerate(batch_order, start=1):
        batch, labels = batches[batch_index]
        forward = ForwardPass(
            weights, batch._replace(names=np.searchsorted(seen_ids, batch.names))
        )
        d_logits = np.nan_to_num(_sigmoid(forward.logits) - labels) / len(labels)
        lr = (
            0.02
            * (1 - step / (len(batch_order) + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in forward.gradients(d_logits).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            weights[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-5)
            )

    embeddings = np.zeros((n_names, _INPUT_SIZE), np.float32)
    embeddings[seen_ids] = weights["names"]
    return weights | {"names": embeddings}


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[..., gate * _STATE_SIZE : (gate + 1) * _STATE_SIZE] for gate in range(4)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
