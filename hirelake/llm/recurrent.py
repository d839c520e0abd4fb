"""A bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (step, window, feature). Internally, windows are the last axis, so that each
gate is one contiguous block.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize weights randomly. The first axis of the GRU weights is the direction."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "intercept": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result *= 0.5
    result += 0.5
    return result


class ForwardPass:
    """A forward pass over a batch of windows; ``logits`` has one value per window.

    ``attention_mask`` (step, window) is true for words and false for padding. The activations that
    :meth:`gradients` needs are saved only when ``for_training`` is set.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        attention_mask: np.ndarray,
        for_training: bool = False,
    ):
        self._weights = weights
        self._inputs = inputs
        self._tape = []
        steps, batch_size, _ = inputs.shape
        size = self._hidden = weights["recurrent"].shape[2]
        self._states = np.empty((steps, 2 * size, batch_size), inputs.dtype)
        for direction, order in enumerate((range(steps), range(steps)[::-1])):
            state = np.zeros((size, batch_size), inputs.dtype)
            for step in order:
                input_proj = weights["input"][direction] @ inputs[step].T
                input_proj += weights["bias"][direction]
                hidden_proj = weights["recurrent"][direction] @ state
                gates = sigmoid(input_proj[: 2 * size] + hidden_proj[: 2 * size])
                update = gates[:size]
                reset = gates[size:]
                hidden_term = hidden_proj[2 * size :]
                candidate = np.tanh(input_proj[2 * size :] + reset * hidden_term)
                if for_training:
                    self._tape.append(
                        (direction, step, state, update, reset, hidden_term, candidate)
                    )
                state = state + update * (candidate - state)
                self._states[step, direction * size : (direction + 1) * size] = state
        attention_scores = np.where(
            attention_mask, weights["attention"] @ self._states, -np.inf
        )
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["intercept"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients for the weights and inputs."""
        weights, size = self._weights, self._hidden
        d_step_logits = self._attention * d_logits
        d_attention_scores = d_step_logits * (self._votes - self._pooled)
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_attention_scores[:, None]
        )
        d_weights = {name: np.zeros_like(values) for name, values in weights.items()}
        d_weights["output"] += np.einsum("shw,sw->h", self._states, d_step_logits)
        d_weights["attention"] += np.einsum(
            "shw,sw->h", self._states, d_attention_scores
        )
        d_weights["intercept"] += d_logits.sum()
        d_inputs = np.zeros_like(self._inputs)
        d_next = [0, 0]
        for direction, step, state, update, reset, hidden_term, candidate in reversed(
            self._tape
        ):
            d_state = (
                d_next[direction]
                + d_states[step, direction * size : (direction + 1) * size]
            )
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_update = d_state * (candidate - state) * update * (1 - update)
            d_reset = d_candidate * hidden_term * reset * (1 - reset)
            d_input_proj = np.concatenate((d_update, d_reset, d_candidate))
            d_hidden_proj = np.concatenate((d_update, d_reset, d_candidate * reset))
            d_weights["input"][direction] += d_input_proj @ self._inputs[step]
            d_weights["bias"][direction] += d_input_proj.sum(axis=1, keepdims=True)
            d_weights["recurrent"][direction] += d_hidden_proj @ state.T
            d_inputs[step] += d_input_proj.T @ weights["input"][direction]
            d_next[direction] = (
                d_state * (1 - update)
                + weights["recurrent"][direction].T @ d_hidden_proj
            )
        return d_weights, d_inputs


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient * gradient - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (self._squares[name] ** 0.5 + 1e-6)
            )
