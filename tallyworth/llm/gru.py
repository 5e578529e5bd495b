"""A bidirectional GRU (Cho et al., 2014) for per-byte classification.

Input is a `(time, batch)` array of bytes. One GRU processes each sequence forwards and another
backwards, and a softmax layer over both hidden states classifies each position.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Pads windows past the end of a text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Weights(NamedTuple):
    """Model parameters, or same-shaped values such as gradients and optimiser moments.

    The first three fields have the direction as their leading axis.
    """

    inputs: np.ndarray  # (direction, gate, byte, state)
    recurrent: np.ndarray  # (direction, gate, state, state)
    outputs: np.ndarray  # (direction, class, state)
    bias: np.ndarray  # (class, 1)


def init_weights(
    num_classes: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights, with update gate biases spanning short to long memory."""
    input_weights = rng.normal(0, 0.2, (2, 3, 256, hidden_size))
    input_weights[:, _UPDATE] += np.linspace(0, 1.5, hidden_size)
    # Saturate the update gate on padding so the state is unchanged and the gate gets no gradient.
    input_weights[:, _UPDATE, PADDING] = 1e4
    recurrent_weights = rng.normal(
        0, 0.5 / hidden_size**0.5, (2, 3, hidden_size, hidden_size)
    )
    output_weights = rng.normal(0, 1 / hidden_size**0.5, (2, num_classes, hidden_size))
    params = (
        input_weights,
        recurrent_weights,
        output_weights,
        np.zeros((num_classes, 1)),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def predict_position_probs(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return class probabilities with shape `(class, time, batch)`. Padded positions are 0."""
    states = [
        _run(weights.inputs[direction], weights.recurrent[direction], windows[order])[
            1:
        ]
        for direction, order in enumerate(_DIRECTIONS)
    ]
    return _classify(weights, states, windows)


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-position cross-entropy loss, given one label per window."""
    caches: list[list] = [[], []]
    states = [
        _run(
            weights.inputs[direction],
            weights.recurrent[direction],
            windows[order],
            caches[direction],
        )
        for direction, order in enumerate(_DIRECTIONS)
    ]
    valid_mask = windows != PADDING
    grad_logits = _classify(weights, [hidden[1:] for hidden in states], windows)
    grad_logits[labels, :, np.arange(len(labels))] -= valid_mask.T
    grad_logits /= max(int(valid_mask.sum()), 1)

    grads = Weights(*map(np.zeros_like, weights))
    grads.bias[:, 0] = grad_logits.sum(axis=(1, 2))
    for direction, order in enumerate(_DIRECTIONS):
        grads.outputs[direction] = np.tensordot(
            grad_logits[:, order], states[direction][1:], 2
        )
        grad_states = np.tensordot(
            grad_logits[:, order], weights.outputs[direction], (0, 0)
        )
        grads.inputs[direction], grads.recurrent[direction] = _backprop_through_time(
            weights.recurrent[direction],
            windows[order],
            states[direction],
            caches[direction],
            grad_states,
        )
    return grads


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update the weights in place with one Adam step per batch and learning rate."""
    first_moments, second_moments = (
        Weights(*map(np.zeros_like, weights)) for _ in range(2)
    )
    for step, (learning_rate, batch) in enumerate(
        zip(learning_rates, batches), start=1
    ):
        grads = compute_gradients(weights, *batch)
        clip_scale = 1 / max(
            1.0, float(np.sqrt(sum(np.square(g).sum() for g in grads)))
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * (np.square(clip_scale * grad) - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            param -= float(learning_rate) * first_moment / (1 - 0.9**step) / denominator


def _run(
    input_weights: np.ndarray,
    recurrent_weights: np.ndarray,
    windows: np.ndarray,
    cache: list | None = None,
) -> np.ndarray:
    """Run one direction's forward pass, returning the initial state and the state after each byte.

    If `cache` is given, the activations needed for backpropagation are appended to it.
    """
    states = np.empty(
        (len(windows) + 1, windows.shape[1], input_weights.shape[-1]),
        input_weights.dtype,
    )
    states[0] = 0
    for t, input_bytes in enumerate(windows):
        hidden_proj = states[t] @ recurrent_weights
        activations = input_weights.take(input_bytes, axis=1, mode="clip")
        gates = activations[:_CANDIDATE]
        candidate = activations[_CANDIDATE]
        state = states[t + 1]
        # Compute the sigmoid via tanh, which is faster.
        gates += hidden_proj[:_CANDIDATE]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += np.multiply(gates[_RESET], hidden_proj[_CANDIDATE], out=state)
        np.tanh(candidate, out=candidate)
        np.subtract(states[t], candidate, out=state)
        state *= gates[_UPDATE]
        state += candidate
        if cache is not None:
            cache.append((*activations, hidden_proj[_CANDIDATE]))
    return states


def _classify(
    weights: Weights, states: list[np.ndarray], windows: np.ndarray
) -> np.ndarray:
    forward_logits, backward_logits = (
        (output_weights @ hidden.reshape(windows.size, -1).T).reshape(
            -1, *windows.shape
        )[:, order]
        for output_weights, hidden, order in zip(weights.outputs, states, _DIRECTIONS)
    )
    scores = forward_logits + backward_logits + weights.bias[:, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores *= (windows != PADDING) / scores.sum(axis=0)
    return scores


def _backprop_through_time(
    recurrent_weights: np.ndarray,
    windows: np.ndarray,
    states: np.ndarray,
    cache: list,
    grad_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one direction's input and recurrent weight gradients from its state gradients."""
    hidden_size = states.shape[-1]
    grad_inputs, grad_hidden_proj = np.empty(
        (2, 3, *grad_states.shape), grad_states.dtype
    )
    transposed_weights = recurrent_weights.transpose(0, 2, 1).copy()
    grad_from_next = np.zeros_like(grad_states[0])
    for t in reversed(range(len(windows))):
        update, reset, candidate, hidden_proj = cache[t]
        grad_state = grad_states[t] + grad_from_next
        grad_candidate = grad_state * (1 - update)
        grad_candidate_preact = grad_candidate * (1 - candidate * candidate)
        grad_hidden_proj[_UPDATE, t] = (
            2 * grad_candidate * update * (states[t] - candidate)
        )
        grad_hidden_proj[_CANDIDATE, t] = grad_candidate_preact * reset
        grad_hidden_proj[_RESET, t] = (
            2 * grad_hidden_proj[_CANDIDATE, t] * hidden_proj * (1 - reset)
        )
        grad_inputs[_CANDIDATE, t] = grad_candidate_preact
        grad_from_next = grad_state * update + (
            grad_hidden_proj[:, t] @ transposed_weights
        ).sum(axis=0)
    grad_inputs[:_CANDIDATE] = grad_hidden_proj[:_CANDIDATE]

    flat_indices = (
        windows.astype(np.intp)[..., None] * hidden_size + np.arange(hidden_size)
    ).ravel()
    grad_input_weights = [
        np.bincount(flat_indices, grad_gate.ravel(), 256 * hidden_size).reshape(
            256, hidden_size
        )
        for grad_gate in grad_inputs
    ]
    return np.stack(grad_input_weights), states[:-1].reshape(
        -1, hidden_size
    ).T @ grad_hidden_proj.reshape(3, -1, hidden_size)
