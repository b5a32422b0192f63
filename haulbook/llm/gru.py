"""A bidirectional GRU with attention pooling that outputs one logit per sequence.

Arrays use a batch-last layout so that each gate is a contiguous block. Both directions are stacked on an axis of
length 2 and computed in the same step.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from haulbook.llm.training import Weights, sigmoid


class _Step(NamedTuple):
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights for ``input_size`` features and ``hidden_size`` hidden units per direction."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "state": 0.5 * sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """Runs the network on ``inputs`` of shape (steps, features, batch) and stores the result in ``logits``."""

    def __init__(self, weights: Weights, inputs: np.ndarray, training: bool = False):
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._steps: list[_Step] = []
        hidden_size = weights["state"].shape[-1]
        seq_len, _, batch_size = inputs.shape
        self._states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        for t, x_t in enumerate(self._inputs):
            input_proj = weights["input"] @ x_t + weights["gate_bias"]
            state_proj = weights["state"] @ state
            gates = sigmoid(input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            state_proj = state_proj[:, -hidden_size:]
            candidate = np.tanh(input_proj[:, -hidden_size:] + reset * state_proj)
            if training:
                self._steps.append(_Step(state, update, reset, state_proj, candidate))
            state = state + update * (candidate - state)
            self._states[t, :hidden_size], self._states[-1 - t, hidden_size:] = state

        scores = weights["attention"] @ self._states
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        # The output layer is linear, so it can be applied to each hidden state before pooling.
        self._values = weights["output"] @ self._states
        self._pooled = (self._attention * self._values).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def backward(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the weight and input gradients. Requires ``training=True``."""
        weights = self._weights
        hidden_size = self._weights["state"].shape[-1]
        d_values = self._attention * d_logits
        d_scores = d_values * (self._values - self._pooled)
        d_states = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_states = np.stack(
            [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
        )

        d_input_proj = np.empty(
            (len(self._steps), 2, 3 * hidden_size, len(d_logits)), d_states.dtype
        )
        d_state_proj = np.empty_like(d_input_proj)
        d_recurrent = 0
        for t, step in reversed(list(enumerate(self._steps))):
            d_state = d_states[t] + d_recurrent
            d_candidate = d_state * step.update * (1 - step.candidate**2)
            d_update = (
                d_state
                * (step.candidate - step.previous)
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            np.concatenate(
                [d_update, d_reset, d_candidate], axis=1, out=d_input_proj[t]
            )
            np.concatenate(
                [d_update, d_reset, d_candidate * step.reset],
                axis=1,
                out=d_state_proj[t],
            )
            d_recurrent = (
                d_state * (1 - step.update) + weights["state"].mT @ d_state_proj[t]
            )

        gradients = {
            "input": (d_input_proj @ self._inputs.mT).sum(axis=0),
            "state": (
                d_state_proj @ np.stack([step.previous for step in self._steps]).mT
            ).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "attention": np.einsum("tfs,ts->f", self._states, d_scores),
            "output": np.einsum("tfs,ts->f", self._states, d_values),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = weights["input"].mT @ d_input_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
