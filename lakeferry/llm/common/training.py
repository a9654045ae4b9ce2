"""Draw a bounded, deterministic training sample, and fit model weights to it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BUCKETS = 2**62

# Adam's default decay rates for the first and second moment estimates (Kingma and Ba, 2015).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999


def bounded_sample(
    df: DataFrame, key: Column, limit: int, total_rows: int
) -> DataFrame:
    """Return the ``limit`` rows with the smallest ``key`` hashes, of ``total_rows`` unique keys.

    The sample is independent of partitioning. Rows are first filtered by a hash threshold, so the
    tasks emit about twice ``limit`` rows in total, regardless of the number of tasks.
    """
    key_hash = F.pmod(F.xxhash64(key), F.lit(HASH_BUCKETS))
    is_candidate = key_hash < min(
        HASH_BUCKETS, HASH_BUCKETS * (2 * limit + 100) // max(total_rows, 1)
    )
    return df.filter(is_candidate).orderBy(key_hash).limit(limit)


def minimize_with_adam(
    weights: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Minimize a loss using Adam with linear learning rate decay, updating ``weights`` in place."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, num_steps + 1):
        bias_correction = (1 - SQUARE_DECAY**step) ** 0.5 / (1 - MEAN_DECAY**step)
        step_size = rate * bias_correction * (1 - (step - 1) / num_steps)
        states = zip(
            weights, compute_gradients(), first_moments, second_moments, strict=True
        )
        for weight, gradient, first_moment, second_moment in states:
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
