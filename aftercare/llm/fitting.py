"""Shared classifier utilities: seeded, size-bounded sampling, a logistic regression solver and model persistence."""

from collections import deque
from collections.abc import Callable
from dataclasses import asdict
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from aftercare.errors import ConvergenceError
from aftercare.functions.randomness import seeded_uniform
from aftercare.sources.storage import Output

_MAX_ITERATIONS = 5000
_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 20


class Model:
    """Base class for fitted models. Subclasses are dataclasses of plain values."""

    def save(self, output: Output) -> None:
        """Save the model as a new version in the output directory."""
        output.next_version(type(self).__name__).document("model", asdict(self))

    @classmethod
    def load(cls, output: Output) -> Self:
        """Load the latest version of this model class from the output directory."""
        return cls(
            **output.latest_version(cls.__name__, last_part="model").read_document(
                "model"
            )
        )


def sample_texts(
    docs: DataFrame, eligible: DataFrame, limit: int, salt: str, seed: int
) -> DataFrame:
    """Sample at most ``limit`` distinct rows of ``eligible`` by ``doc_id`` and join in their ``text``.

    Sampling uses only the ids, which are then broadcast, so the corpus is scanned but not shuffled.
    """
    eligible = eligible.dropna()
    sample_key = seeded_uniform("doc_id", salt, seed)
    candidates = eligible.filter(
        sample_key < 2 * limit / max(eligible.count(), 1)
    ).distinct()
    sampled = docs.select("doc_id", "text").join(
        broadcast(candidates.orderBy(sample_key, *candidates.columns).limit(limit)),
        "doc_id",
    )
    return sampled.groupBy(*eligible.columns).agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflowing on large inputs."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    matvec: Callable[[np.ndarray], np.ndarray],
    rmatvec: Callable[[np.ndarray], np.ndarray],
    labels: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise log loss plus per-weight L2 penalties with L-BFGS.

    For the design matrix ``X``, ``matvec`` computes ``X @ v`` and ``rmatvec`` computes ``X.T @ v``.
    """

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = matvec(weights)
        loss = (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + penalties @ weights**2 / 2
        )
        return loss, rmatvec(sigmoid(logits) - labels) + penalties * weights

    weights, history = np.zeros(len(penalties)), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(weights)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) <= _TOLERANCE * (1 + loss):
            return weights
        while (trial := loss_and_gradient(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    raise ConvergenceError(
        f"a logistic model did not converge in {_MAX_ITERATIONS} steps"
    )


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
