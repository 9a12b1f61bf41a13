"""Training utilities shared by the two classifiers: bounded sampling and gradient descent."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from airshed.runtime import checkpoint


def sampling_key() -> Column:
    """Return a deterministic pseudo-random sort key for documents."""
    return xxhash64(col("doc_id").cast("long"), lit("sample"))


def sample_texts(docs: DataFrame, candidates: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows of ``candidates``, which is unique by ``doc_id``, and join in their ``text``.

    Sampling shuffles only ids. Null ids are never sampled. If an id has several texts, the maximum is used.
    """
    matched = candidates.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled = checkpoint(matched.orderBy(sampling_key(), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return texts.groupBy(*(sampled[f"`{name}`"] for name in sampled.columns)).agg(
        F.max("text").alias("text")
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run gradient descent with Adam, decaying the learning rate linearly to zero."""
    weights = initial_weights
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = weights - rate * (1 - step / steps) * direction
    return weights
