"""A small bidirectional GRU with attention pooling, including its backward pass.

Arrays are time-major with the batch dimension last, so every gate operation runs over contiguous
memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class AttentiveGru:
    """A bidirectional GRU that pools its hidden states with attention into one logit per sequence.

    ``inputs`` has shape (steps, features, batch). ``mask`` has shape (steps, batch) and is false
    for trailing padding, which is excluded from attention.
    """

    weights: Weights

    @classmethod
    def initial(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> AttentiveGru:
        shapes = {
            "key": (hidden_size, 2 * hidden_size),
            "query": (1, hidden_size),
            "output": (1, 2 * hidden_size),
        }
        weights = {"output_bias": np.zeros((1, 1))}
        for name in _DIRECTIONS:
            shapes[f"{name}_input"] = (3 * hidden_size, input_size)
            shapes[f"{name}_state"] = (3 * hidden_size, hidden_size)
            weights[f"{name}_bias"] = np.zeros((3 * hidden_size, 1))
        weights |= {
            name: rng.normal(0, shape[1] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = [
            self._read(name, inputs[order])[order]
            for name, order in _DIRECTIONS.items()
        ]
        return self._pool(np.concatenate(states, axis=1), mask)[0]

    def gradients(
        self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to the weights and inputs."""
        w = self.weights
        tapes = {name: [] for name in _DIRECTIONS}
        states = np.concatenate(
            [
                self._read(n, inputs[order], tapes[n])[order]
                for n, order in _DIRECTIONS.items()
            ],
            axis=1,
        )
        logits, keys, attention, values = self._pool(states, mask)

        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(inputs.dtype)
        d_values = attention * d_logits
        d_scores = d_values * (values - logits)
        d_keys = w["query"].T * d_scores * (1 - keys**2)
        d_states = w["output"].T * d_values + w["key"].T @ d_keys
        grads = {
            "output": _sum_outer_products(d_values, states),
            "output_bias": d_logits.sum().reshape(1, 1),
            "query": _sum_outer_products(d_scores, keys),
            "key": _sum_outer_products(d_keys, states),
        }
        d_inputs = np.zeros_like(inputs)
        for (name, order), d_hidden in zip(
            _DIRECTIONS.items(), np.split(d_states, 2, axis=1)
        ):
            d_gates, grads[f"{name}_state"] = self._unread(
                name, tapes[name], d_hidden[order]
            )
            grads[f"{name}_input"] = _sum_outer_products(d_gates, inputs[order])
            grads[f"{name}_bias"] = d_gates.sum(axis=(0, 2))[:, None]
            d_inputs[order] += w[f"{name}_input"].T @ d_gates
        return grads, d_inputs

    def _read(
        self, name: str, inputs: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Run the forward pass for direction ``name`` and return the hidden state after each step.

        If ``tape`` is given, append the activations that ``_unread`` needs for backpropagation.
        """
        w_input, w_state, bias = (
            self.weights[f"{name}_{n}"] for n in ("input", "state", "bias")
        )
        hidden_size = w_state.shape[1]
        states = np.empty((len(inputs), hidden_size, inputs.shape[2]), inputs.dtype)
        state = np.zeros_like(states[0])
        for step, features in enumerate(inputs):
            input_proj = w_input @ features + bias
            state_proj = w_state @ state
            gates = sigmoid(input_proj[:-hidden_size] + state_proj[:-hidden_size])
            update = gates[:hidden_size]
            reset = gates[hidden_size:]
            candidate = np.tanh(
                input_proj[-hidden_size:] + reset * state_proj[-hidden_size:]
            )
            if tape is not None:
                tape.append(
                    (state, update, reset, state_proj[-hidden_size:], candidate)
                )
            states[step] = state = state + update * (candidate - state)
        return states

    def _unread(
        self, name: str, tape: list, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time to each step's gate inputs and to the recurrent weights."""
        w_state = self.weights[f"{name}_state"]
        d_input_projs = []
        d_weights = np.zeros_like(w_state)
        d_carry = 0
        for (state, update, reset, state_proj, candidate), d_state in zip(
            tape[::-1], d_states[::-1]
        ):
            d_state = d_state + d_carry
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - state) * update * (1 - update)
            d_reset = d_candidate * state_proj * reset * (1 - reset)
            d_input_projs.append(np.concatenate([d_update, d_reset, d_candidate]))
            d_state_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
            d_weights += d_state_proj @ state.T
            d_carry = d_state * (1 - update) + w_state.T @ d_state_proj
        return np.array(d_input_projs[::-1]), d_weights

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        keys = np.tanh(w["key"] @ states)
        scores = np.where(mask[:, None], w["query"] @ keys, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        values = w["output"] @ states + w["output_bias"]
        return (attention * values).sum(axis=(0, 1)), keys, attention, values


class Adam:
    """The Adam optimizer (Kingma and Ba) with default decay rates. Updates weights in place."""

    def __init__(self, weights: Weights, learning_rate: float) -> None:
        self.weights = weights
        self.rate = learning_rate
        self.steps = 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights) -> None:
        self.steps += 1
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.001 * (gradient**2 - self.squares[name])
            self.weights[name] -= (
                step_size * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products over the time and batch dimensions."""
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)
