"""A bidirectional gated recurrent unit network (Cho et al., 2014) for per-byte classification.

The input is a (position, window) matrix of byte values, with short windows right-padded with
``PAD``. Both directions run in the same array operations, the second on the reversed rows. Array
axes, where present, are ordered as (position, direction, unit, window).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lakeferry.llm.common.training import minimize_with_adam

PAD = 256
MAX_GRADIENT_NORM = 1.0

# Saturates the update gate so that padding neither changes the hidden state nor gets gradients.
_GATE_SATURATION_LOGIT = 100.0


class _Step(NamedTuple):
    before: np.ndarray
    keep: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class BiGru:
    """A bidirectional GRU with input, recurrent and output weights for each direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, units: int, class_count: int, rng: np.random.Generator) -> BiGru:
        """Create a randomly initialized network."""
        shapes = [
            (2, 3 * units, PAD + 1),
            (2, 3 * units, units),
            (2, class_count, units),
        ]
        inputs, recurrent, readout = (
            0.2 * rng.standard_normal(n, np.float32) for n in shapes
        )
        inputs[:, :units] += 0.5
        inputs[:, :units, PAD] = _GATE_SATURATION_LOGIT
        return cls(inputs, recurrent, readout, np.zeros((class_count, 1), np.float32))

    @property
    def parameters(self) -> list[np.ndarray]:
        """All weights, in the order of :meth:`gradients`."""
        return [self.inputs, self.recurrent, self.readout, self.bias]

    def train(
        self, sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Train in place on ``steps`` batches of symbols and labels."""

        def compute_clipped_gradients() -> list[np.ndarray]:
            gradients = self.gradients(*sample_batch())
            norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
            return [
                gradient / max(1.0, norm / MAX_GRADIENT_NORM) for gradient in gradients
            ]

        minimize_with_adam(self.parameters, compute_clipped_gradients, steps, rate=0.05)

    def label(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (position, class, window), zero at padded positions."""
        return self._probabilities(symbols, (step.state for step in self._run(symbols)))

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        steps = list(self._run(symbols))
        states = np.stack([step.state for step in steps])
        d_logits = self._probabilities(symbols, iter(states))
        d_logits[:, labels, np.arange(len(labels))] -= symbols != PAD
        d_logits /= np.count_nonzero(symbols != PAD)
        d_logits_by_direction = _stack_bidirectional(d_logits)
        d_outputs = self.readout.swapaxes(1, 2) @ d_logits_by_direction
        d_gates = []
        d_recurrent = np.zeros_like(self.recurrent)
        d_next = np.zeros_like(states[0])
        for step, d_output in zip(steps[::-1], d_outputs[::-1], strict=True):
            d_state = d_next + d_output
            d_candidate = d_state * (1 - step.keep) * (1 - step.proposal**2)
            d_update = (
                d_state
                * (step.before - step.proposal)
                * 2
                * step.keep
                * (1 - step.keep)
            )
            d_reset = d_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
            d_gates.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
            d_h_proj = np.concatenate(
                [d_update, d_reset, d_candidate * step.reset], axis=1
            )
            d_recurrent += d_h_proj @ step.before.swapaxes(1, 2)
            d_next = d_state * step.keep + self.recurrent.swapaxes(1, 2) @ d_h_proj
        d_readout = (d_logits_by_direction @ states.swapaxes(2, 3)).sum(axis=0)
        d_inputs = self._by_symbol(np.stack(d_gates[::-1]), symbols)
        return [d_inputs, d_recurrent, d_readout, d_logits.sum(axis=(0, 2))[:, None]]

    def _run(self, symbols: np.ndarray) -> Iterator[_Step]:
        units = self.recurrent.shape[2]
        state = np.zeros((2, units, symbols.shape[1]), self.inputs.dtype)
        for step_symbols in _stack_bidirectional(symbols):
            x_proj = np.empty((2, 3 * units, symbols.shape[1]), self.inputs.dtype)
            for direction in range(2):
                self.inputs[direction].take(
                    step_symbols[direction], 1, x_proj[direction], "clip"
                )
            h_proj = self.recurrent @ state
            # Compute the update and reset gates in place as sigmoid(2x) = (tanh(x) + 1) / 2.
            gates = x_proj[:, : 2 * units]
            candidate = x_proj[:, 2 * units :]
            gates += h_proj[:, : 2 * units]
            np.tanh(gates, out=gates)
            gates += 1
            gates /= 2
            update = gates[:, :units]
            reset = gates[:, units:]
            cand_proj = h_proj[:, 2 * units :]
            candidate += reset * cand_proj
            np.tanh(candidate, out=candidate)
            prev_state = state
            state = candidate + update * (state - candidate)
            yield _Step(prev_state, update, reset, cand_proj, candidate, state)

    def _probabilities(
        self, symbols: np.ndarray, states: Iterator[np.ndarray]
    ) -> np.ndarray:
        logits = np.stack([self.readout @ state for state in states])
        logits = logits[:, 0] + logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((symbols != PAD) / exp_logits.sum(axis=1))[:, None]

    def _by_symbol(self, gradients: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(0, self.inputs.size, PAD + 1).reshape(2, -1, 1)
        flat_idx = row_offsets + _stack_bidirectional(symbols)[:, :, None]
        sums = np.bincount(flat_idx.ravel(), gradients.ravel(), self.inputs.size)
        return sums.reshape(self.inputs.shape).astype(self.inputs.dtype)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
