"""A bidirectional GRU layer with attention pooling, including its backward pass.

Arrays have shape (step, direction, unit, window), so a single matrix multiplication advances both
directions of all windows by one time step.
"""

import numpy as np

from tillwire.llm.descent import Weights, sigmoid


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights, stacking the update gate, reset gate and candidate state per direction."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": np.zeros(2 * hidden_size),
        "offset": np.zeros(1),
    }
    # Spread the update gate biases so initial memory timescales range from one word to dozens.
    weights["bias"][:, :hidden_size, 0] = np.linspace(2, -3, hidden_size)
    return {name: param.astype(np.float32) for name, param in weights.items()}


class BiGRUPass:
    """A forward pass over inputs of shape (step, window, feature), producing one logit per window.

    ``mask`` (step, window) is false for padding, which is excluded from state updates and attention.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        self._weights = weights
        self._units = weights["recurrent"].shape[-1]
        self._inputs = _stack_directions(inputs, inputs).swapaxes(2, 3)
        self._present = _stack_directions(mask, mask)[:, :, None].astype(inputs.dtype)
        self._states = np.zeros(
            (len(inputs) + 1, 2, self._units, inputs.shape[1]), inputs.dtype
        )
        for step, state in enumerate(self._states[:-1]):
            update, _, _, candidate = self._gates(step)
            self._states[step + 1] = state + update * (candidate - state)

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = np.where(mask, weights["attention"] @ self._outputs, -np.inf)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self._pooled = np.einsum("sw,suw->uw", self.attention, self._outputs)
        self.logits = weights["output"] @ self._pooled + weights["offset"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the weight and input gradients."""
        weights, hidden_size = self._weights, self._units
        d_values = self.attention * d_logits
        d_scores = d_values * (weights["output"] @ (self._outputs - self._pooled))
        d_outputs = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_states = _stack_directions(
            d_outputs[:, :hidden_size], d_outputs[:, hidden_size:]
        )

        prev_states = self._states[:-1]
        update, reset, hidden_proj, candidate = self._gates(slice(len(prev_states)))
        candidate_deriv = update * (1 - candidate**2)
        gate_derivs = [
            update * (1 - update) * (candidate - prev_states),
            candidate_deriv * hidden_proj * reset * (1 - reset),
        ]
        input_derivs = np.concatenate([*gate_derivs, candidate_deriv], axis=2)
        hidden_derivs = np.concatenate([*gate_derivs, candidate_deriv * reset], axis=2)
        for step in range(len(prev_states) - 1, 0, -1):
            d_via_gates = weights["recurrent"].mT @ (
                hidden_derivs[step] * np.tile(d_states[step], (3, 1))
            )
            d_states[step - 1] += d_states[step] * (1 - update[step]) + d_via_gates
        d_input_proj, d_hidden_proj = (
            derivs * np.tile(d_states, (3, 1))
            for derivs in (input_derivs, hidden_derivs)
        )

        d_inputs = d_input_proj.mT @ weights["input"]
        d_weights = {
            "input": (d_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ prev_states.mT).sum(axis=0),
            "bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sw,suw->u", d_scores, self._outputs),
            "output": self._pooled @ d_logits,
            "offset": d_logits.sum(keepdims=True),
        }
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]

    def _gates(self, steps: int | slice) -> tuple[np.ndarray, ...]:
        """Return the update gate, reset gate, candidate's hidden projection and candidate state."""
        hidden_size = self._units
        input_proj = (
            self._weights["input"] @ self._inputs[steps] + self._weights["bias"]
        )
        hidden_proj = self._weights["recurrent"] @ self._states[steps]
        gates = sigmoid(
            input_proj[..., : 2 * hidden_size, :]
            + hidden_proj[..., : 2 * hidden_size, :]
        )
        update = gates[..., :hidden_size, :] * self._present[steps]
        reset = gates[..., hidden_size:, :]
        hidden_proj = hidden_proj[..., 2 * hidden_size :, :]
        return (
            update,
            reset,
            hidden_proj,
            np.tanh(input_proj[..., 2 * hidden_size :, :] + reset * hidden_proj),
        )


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)
