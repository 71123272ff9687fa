"""Shared training utilities for the text classifiers: bounded sampling and an L-BFGS optimiser."""

import logging
from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    xxhash64,
)

from staylens.operators.joins import join_lookup
from staylens.sources.store import stage

log = logging.getLogger(__name__)

LBFGS_HISTORY_SIZE = 8

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_by_label(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` texts with their ``label``, balancing classes where possible.

    ``labels`` has ``doc_id`` and ``label``; null labels and those with no matching document are
    ignored. Rows are sampled in order of ``ticket``, a sort key derived from a hash of the id.
    ``label_rows`` is the number of documents with that label before sampling.
    """
    valid_df = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    valid_df = stage(valid_df.distinct())
    label_counts = stage(valid_df.groupBy("label").agg(count("*").alias("label_rows")))
    # A uniform hash scaled by the label count approximates the row's rank within its label.
    sort_key = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("label_rows")
    sampled_df = join_lookup(valid_df, label_counts, "label", "doc_id").withColumn(
        "ticket", sort_key
    )
    sampled_df = stage(sampled_df.orderBy("ticket", "label").limit(max_rows))
    texts = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    deduplicated_text = make_valid_utf8(coalesce(F.max("text"), lit(""))).alias("text")
    return stage(texts.groupBy(*sampled_df.columns).agg(deduplicated_text))


def collect_sample(sample: DataFrame) -> pa.Table:
    """Collect a sample to the driver in sampling order, regardless of partitioning."""
    return sample.toArrow().sort_by([("ticket", "ascending"), ("label", "ascending")])


def collect_texts(sample: DataFrame, max_characters: int) -> pa.Table:
    """Collect the first texts of a sample, untruncated, up to ``max_characters`` in total.

    Texts longer than a quarter of that limit are skipped.
    """
    sample = sample.filter(length("text") <= max_characters // 4)
    sizes = collect_sample(
        sample.select("ticket", "label", length("text").alias("length"))
    )
    over_limit = sizes["ticket"].to_numpy()[
        np.cumsum(sizes["length"].to_numpy()) > max_characters
    ]
    return collect_sample(
        sample.filter(col("ticket") < float(over_limit.min(initial=np.inf)))
    )


def compute_importance_weights(sample: pa.Table) -> np.ndarray:
    """Compute row weights with mean 1 that restore the label distribution from before sampling."""
    _, label_ids, sample_counts = np.unique(
        sample["label"], return_inverse=True, return_counts=True
    )
    weights = sample["label_rows"].to_numpy() / sample_counts[label_ids]
    return weights / weights.mean()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Objective,
    point: np.ndarray,
    tolerance: float = 1e-4,
    max_iterations: int = 1_000,
) -> np.ndarray:
    """Minimise a smooth objective that returns its loss and gradient, using L-BFGS.

    Stops once the mean relative loss reduction over recent steps is at most ``tolerance``.
    """
    loss, gradient = objective(point)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    reductions = deque([np.inf], maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        if (
            np.mean(reductions) <= tolerance * max(abs(loss), 1)
            or np.abs(gradient).max() < 1e-9
        ):
            return point
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(point + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
            if not np.abs(step).max() > 1e-12:
                return point
        grad_diff = trial[1] - gradient
        if step @ grad_diff > 1e-12:
            history.append((step, grad_diff))
        else:
            history.clear()
        reductions.append(loss - trial[0])
        point, (loss, gradient) = point + step, trial
    log.warning("The fit had not settled after %d iterations", max_iterations)
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        ) * step
    return direction
