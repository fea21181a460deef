"""Training and inference for a bidirectional GRU that classifies each byte.

The input is a batch of *windows*: a [step, window] array of symbols, with trailing padding.
Each time step is vectorized over both directions and all windows, so it takes only a few array
operations.
"""

from collections.abc import Iterable
from dataclasses import astuple, dataclass

import numpy as np

# Extra symbol after the 256 byte values. It leaves the hidden state unchanged and has no label.
PADDING = 256
SYMBOLS = 257
RESET, UPDATE, CANDIDATE = range(3)

# Adam's moment decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    """Stack the forward and reversed sequences on a new direction axis after the time axis."""
    return np.stack([values, values[::-1]], axis=1)


def _softsign_inplace(values: np.ndarray) -> None:
    """Apply softsign in place. It has a similar shape to tanh but is much cheaper to compute."""
    divisor = np.abs(values)
    divisor += 1
    values /= divisor


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activations)) ** 2


def _embedding_indices(windows: np.ndarray) -> np.ndarray:
    return _stack_bidirectional(windows) + np.array([[0], [SYMBOLS]])


@dataclass(frozen=True)
class Network:
    """A bidirectional GRU with separate weights for each direction.

    ``inputs`` has shape [gate, direction * symbol, unit], ``recurrent`` [gate, direction, unit,
    unit] and ``outputs`` [direction, class, unit]. Each symbol's row in ``inputs`` combines the
    embedding, input projection and bias into a single lookup.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    def probabilities(
        self, windows: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return class probabilities of shape [step, class, window], with zeros at padding."""
        embedding_indices = _embedding_indices(windows)
        _, num_classes, hidden_size = self.outputs.shape
        state = np.zeros((2, windows.shape[1], hidden_size), self.inputs.dtype)
        logits = np.empty((len(windows), 2, num_classes, windows.shape[1]), state.dtype)
        for step, symbols in enumerate(embedding_indices):
            gates = self.inputs.take(symbols, axis=1)
            hidden_proj = state @ self.recurrent
            reset_update_gates = gates[:CANDIDATE]
            candidate = gates[CANDIDATE]
            reset_update_gates += hidden_proj[:CANDIDATE]
            _softsign_inplace(reset_update_gates)
            reset_update_gates += 1
            reset_update_gates *= 0.5
            candidate += gates[RESET] * hidden_proj[CANDIDATE]
            _softsign_inplace(candidate)
            prev_state, state = state, state - candidate
            state *= gates[UPDATE]
            state += candidate
            np.matmul(self.outputs, state.mT, out=logits[step])
            if tape is not None:
                tape.append((prev_state, gates, hidden_proj[CANDIDATE], state))
        scores = logits[:, 0] + logits[::-1, 1]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= ((windows != PADDING) / scores.sum(axis=1))[:, None]
        return scores

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        tape, valid_mask = [], windows != PADDING
        grad_logits = self.probabilities(windows, tape)
        grad_logits[:, labels, np.arange(len(labels))] -= valid_mask
        grad_logits = _stack_bidirectional(
            grad_logits / grad_logits.dtype.type(valid_mask.sum())
        )
        prev_states, gates, hidden_proj, states = map(np.stack, zip(*tape))
        reset, update, candidate = gates.swapaxes(0, 1)

        # Local derivatives of each new state with respect to each gate's input and hidden projection.
        grad_candidate = (1 - update) * _softsign_derivative(candidate)
        grad_reset = (
            grad_candidate * hidden_proj * _softsign_derivative(2 * reset - 1) / 2
        )
        grad_update = (
            (prev_states - candidate) * _softsign_derivative(2 * update - 1) / 2
        )
        grad_inputs = np.stack([grad_reset, grad_update, grad_candidate], axis=1)
        grad_hidden_proj = np.stack(
            [grad_reset, grad_update, grad_candidate * reset], axis=1
        )

        grad_from_outputs = grad_logits.mT @ self.outputs
        grad_from_next_step = 0
        for step in reversed(range(len(windows))):
            grad_state = grad_from_outputs[step] + grad_from_next_step
            grad_inputs[step] *= grad_state
            grad_hidden_proj[step] *= grad_state
            grad_from_next_step = grad_state * update[step] + (
                grad_hidden_proj[step] @ self.recurrent.mT
            ).sum(axis=0)

        hidden_size = self.inputs.shape[-1]
        flat_indices = (
            _embedding_indices(windows)[..., None] * hidden_size
            + np.arange(hidden_size)
        ).ravel()
        weights_per_gate = self.inputs[0].size
        grad_embeddings = [
            np.bincount(flat_indices, grad_gate.ravel(), weights_per_gate)
            for grad_gate in grad_inputs.swapaxes(0, 1)
        ]
        return Network(
            np.reshape(grad_embeddings, self.inputs.shape).astype(self.inputs.dtype),
            (prev_states.mT[:, None] @ grad_hidden_proj).sum(axis=0),
            (grad_logits @ states).sum(axis=0),
        )


def initialize_network(
    num_classes: int, hidden_size: int, rng: np.random.Generator
) -> Network:
    inputs = rng.normal(0, 0.1, (3, 2 * SYMBOLS, hidden_size))
    # Bias the update gates for initial memory spans of about 1 to 10 bytes. Padding saturates the
    # update gate so the hidden state is preserved.
    inputs[UPDATE] += np.linspace(-2, 4, hidden_size)
    inputs[UPDATE, PADDING::SYMBOLS] = 1e20
    recurrent = rng.normal(0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size))
    outputs = rng.normal(0, 1 / hidden_size**0.5, (2, num_classes, hidden_size))
    return Network(
        *(weights.astype(np.float32) for weights in (inputs, recurrent, outputs))
    )


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> Network:
    """Return a copy of the network trained with one Adam step per (windows, labels) batch."""
    weights = astuple(network)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (learning_rate, batch) in enumerate(
        zip(learning_rates, batches), start=1
    ):
        gradients = astuple(Network(*weights).gradients(*batch))
        step_size = (
            learning_rate * (1 - SQUARE_DECAY**step) ** 0.5 / (1 - MEAN_DECAY**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + EPSILON)
    return Network(*weights)
