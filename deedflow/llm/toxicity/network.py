"""Forward and backward passes of a bidirectional GRU with attention pooling.

Sequences have shape (step, feature, window), so that each operation is vectorized across windows.
"""

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Axis 0 of the GRU weights is the direction; gate order is update, reset, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


class ForwardPass:
    """A forward pass over a batch of windows. ``mask`` has shape (step, window) and is false for padding."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ):
        self._weights, self._inputs = weights, inputs
        self._hidden = hidden_size = weights["recurrent"].shape[-1]
        self._traces: tuple[list, list] = ([], [])
        self._states = np.empty(
            (len(inputs), 2 * hidden_size, inputs.shape[-1]), inputs.dtype
        )
        for direction, order in enumerate(_DIRECTIONS):
            state = np.zeros((hidden_size, inputs.shape[-1]), inputs.dtype)
            for step in range(len(inputs))[order]:
                input_proj = weights["input"][direction] @ inputs[step]
                input_proj += weights["gate_bias"][direction]
                hidden_proj = weights["recurrent"][direction] @ state
                gates = sigmoid(input_proj[:-hidden_size] + hidden_proj[:-hidden_size])
                update = gates[:hidden_size]
                reset = gates[hidden_size:]
                candidate = np.tanh(
                    input_proj[-hidden_size:] + reset * hidden_proj[-hidden_size:]
                )
                if for_training:
                    self._traces[direction].append(
                        (
                            step,
                            state,
                            update,
                            reset,
                            hidden_proj[-hidden_size:],
                            candidate,
                        )
                    )
                state = candidate + update * (state - candidate)
                self._states[
                    step, direction * hidden_size : (direction + 1) * hidden_size
                ] = state

        scores = np.where(mask, weights["attention"] @ self._states, -np.inf)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        # The output layer is linear, so applying it before pooling gives the same logit with less work.
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits``, the loss gradient for each logit, and return the weight and input gradients."""
        weights, hidden_size = self._weights, self._hidden
        d_outputs = d_logits * self._attention
        d_scores = d_outputs * (self._votes - self._pooled)
        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        grads["output_bias"] += d_logits.sum()
        grads["output"] += np.einsum("sfw,sw->f", self._states, d_outputs)
        grads["attention"] += np.einsum("sfw,sw->f", self._states, d_scores)
        d_states = (
            d_outputs[:, None] * weights["output"][:, None]
            + d_scores[:, None] * weights["attention"][:, None]
        )

        d_inputs = np.zeros_like(self._inputs)
        for direction, trace in enumerate(self._traces):
            d_state = 0
            for step, prev_state, update, reset, hidden_proj, candidate in reversed(
                trace
            ):
                d_state = (
                    d_state
                    + d_states[
                        step, direction * hidden_size : (direction + 1) * hidden_size
                    ]
                )
                d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
                d_update = d_state * (prev_state - candidate) * update * (1 - update)
                d_reset = d_candidate * hidden_proj * reset * (1 - reset)
                d_input_proj = np.concatenate((d_update, d_reset, d_candidate))
                d_hidden_proj = np.concatenate((d_update, d_reset, d_candidate * reset))
                grads["input"][direction] += d_input_proj @ self._inputs[step].T
                grads["gate_bias"][direction] += d_input_proj.sum(axis=1, keepdims=True)
                grads["recurrent"][direction] += d_hidden_proj @ prev_state.T
                d_inputs[step] += weights["input"][direction].T @ d_input_proj
                d_state = (
                    d_state * update + weights["recurrent"][direction].T @ d_hidden_proj
                )
        return grads, d_inputs
