"""A small bidirectional GRU that classifies every position in a byte window.

Hidden states have shape (direction, window, unit), and both directions are computed in the same
step. The gates are hard sigmoids with the slope and offset folded into the weights, so the
activation reduces to clipping the input to [0, 1].
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Padding token for short windows. It saturates the update gate, leaving the hidden state unchanged.
PAD = 256

_VOCAB_SIZE = PAD + 1
_RESET, _KEEP, _NEW = range(3)
_GATE_SLOPE = 0.25


class GRUWeights(NamedTuple):
    """GRU model weights.

    The leading axis of size 3 indexes the reset gate (``_RESET``), the update gate (``_KEEP``) and
    the candidate state (``_NEW``).
    """

    inputs: np.ndarray  # (3, direction * token, unit)
    recurrent: np.ndarray  # (3, direction, unit, unit)
    readout: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)


class _StepActivations(NamedTuple):
    state: np.ndarray
    gates: np.ndarray
    carried: np.ndarray
    proposal: np.ndarray


def init_weights(num_classes: int, units: int, rng: np.random.Generator) -> GRUWeights:
    """Initialize small random weights, with gate activations centered on 0.5."""
    inputs = rng.normal(0, 0.5, (3, 2 * _VOCAB_SIZE, units))
    recurrent = rng.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units))
    inputs[:_NEW] = 0.5 + _GATE_SLOPE * inputs[:_NEW]
    recurrent[:_NEW] *= _GATE_SLOPE
    inputs[_KEEP, PAD::_VOCAB_SIZE] = 1e6
    readout = rng.normal(0, 1 / np.sqrt(units), (2, num_classes, units))
    weights = (inputs, recurrent, readout, np.zeros((num_classes, 1)))
    return GRUWeights(*(weight.astype(np.float32) for weight in weights))


def probabilities(
    weights: GRUWeights,
    windows: np.ndarray,
    activations: list[_StepActivations] | None = None,
) -> np.ndarray:
    """Run the forward pass from tokens (window, position) to probabilities.

    The result has shape (position, class, window). If ``activations`` is given, each step's
    activations are appended to it for backpropagation.
    """
    indices = _to_bidirectional_indices(windows)
    state = np.zeros((2, len(windows), weights.inputs.shape[-1]), weights.inputs.dtype)
    scores = np.empty((len(indices), len(weights.bias), len(windows)), state.dtype)
    scores[:] = weights.bias
    for t, step_indices in enumerate(indices):
        step = _forward_step(weights, step_indices, state)
        state = step.state
        forward, backward = weights.readout @ state.swapaxes(1, 2)
        scores[t] += forward
        scores[-1 - t] += backward
        if activations is not None:
            activations.append(step)
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _to_bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (time, direction, window)."""
    forward = windows.T.astype(np.intp)
    return np.stack([forward, forward[::-1] + _VOCAB_SIZE], axis=1)


def _forward_step(
    weights: GRUWeights, indices: np.ndarray, state: np.ndarray
) -> _StepActivations:
    input_proj = weights.inputs.take(indices, axis=1)
    hidden_proj = state @ weights.recurrent
    gates = input_proj[:_NEW]
    candidate = input_proj[_NEW]
    gates += hidden_proj[:_NEW]
    gates.clip(0, 1, out=gates)
    candidate += gates[_RESET] * hidden_proj[_NEW]
    np.tanh(candidate, out=candidate)
    state = state - candidate
    state *= gates[_KEEP]
    state += candidate
    return _StepActivations(state, gates, hidden_proj[_NEW], candidate)


def compute_gradients(
    weights: GRUWeights, windows: np.ndarray, labels: np.ndarray
) -> GRUWeights:
    """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
    activations: list[_StepActivations] = []
    d_logits = probabilities(weights, windows, activations)
    d_logits[:, labels, np.arange(len(windows))] -= 1
    non_pad_mask = windows.T != PAD
    d_logits *= (non_pad_mask / non_pad_mask.sum())[:, None, :]
    d_outputs = np.stack([d_logits, d_logits[::-1]], axis=1)

    states = np.stack(
        [np.zeros_like(activations[0].state), *(step.state for step in activations)]
    )
    d_output_states = d_outputs.swapaxes(2, 3) @ weights.readout
    d_inputs = np.empty((len(activations), 3, *states.shape[1:]), states.dtype)
    d_recurrent = np.zeros_like(weights.recurrent)
    d_state = np.zeros_like(states[0])
    for t in reversed(range(len(activations))):
        (_, gates, hidden_proj, candidate), prev_state, d_input = (
            activations[t],
            states[t],
            d_inputs[t],
        )
        d_state += d_output_states[t]
        d_input[_NEW] = d_state * (1 - gates[_KEEP]) * (1 - candidate**2)
        d_input[_RESET] = d_input[_NEW] * hidden_proj
        d_input[_KEEP] = d_state * (prev_state - candidate)
        d_input[:_NEW] *= (gates > 0) & (gates < 1)
        d_hidden_proj = d_input.copy()
        d_hidden_proj[_NEW] *= gates[_RESET]
        d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
        d_state *= gates[_KEEP]
        d_state += (d_hidden_proj @ weights.recurrent.swapaxes(2, 3)).sum(axis=0)

    flat_indices = np.arange(weights.inputs.size).reshape(weights.inputs.shape)
    used_indices = flat_indices.take(
        _to_bidirectional_indices(windows), axis=1
    ).swapaxes(0, 1)
    d_embeddings = np.bincount(
        used_indices.ravel(), d_inputs.ravel(), flat_indices.size
    ).reshape(flat_indices.shape)
    d_readout = (d_outputs @ states[1:]).sum(axis=0)
    return GRUWeights(
        d_embeddings, d_recurrent, d_readout, d_logits.sum(axis=(0, 2))[:, None]
    )


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    *,
    units: int,
    steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.05,
    seed: int = 0,
) -> GRUWeights:
    """Train a GRU on windows with one label each, using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    weights = init_weights(labels.max() + 1, units, rng)
    slopes = np.array([_GATE_SLOPE, _GATE_SLOPE, 1])
    lr_scales = (slopes[:, None, None], slopes[:, None, None, None], 1, 1)
    first_moments, second_moments = (
        [np.zeros(weight.shape) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=batch_size)
        gradients = compute_gradients(
            weights, windows[batch_indices], labels[batch_indices]
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v, lr_scale in zip(
            weights, gradients, first_moments, second_moments, lr_scales
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= step_size * lr_scale * m / (np.sqrt(v) + 1e-6)
    return weights
