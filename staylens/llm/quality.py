"""A quality classifier: pooled random-indexing vectors and a two-layer network.

Word vectors are fitted on the whole corpus, labelled or not. The network is trained on labelled
documents, with a fifth held out for temperature scaling, which calibrates the probabilities by
dividing the logits by a fitted scalar.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staylens.llm.learning import (
    collect_sample,
    sample_by_label,
    minimise,
    compute_importance_weights,
    sigmoid,
)
from staylens.llm.random_indexing import POOLED_WIDTH, fit_word_vectors, pooled
from staylens.llm.tokens import apply_text_udf
from staylens.operators.sizing import repartition_for_parallelism

THRESHOLD = 0.3
HIDDEN_UNITS = 32
PARAMETERS = (POOLED_WIDTH + 2) * HIDDEN_UNITS + 1
CALIBRATION_STRIDE = 5


class QualityModel(NamedTuple):
    """Word vectors, the ``centre`` and ``scale`` of pooled features, and the calibrated network."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    network: np.ndarray
    temperature: float


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, penalty: float = 0.3
) -> QualityModel:
    """Fit the classifier on ``labels`` (``doc_id`` and ``label``: 1 for good, otherwise 0).

    The network is fitted on the pooled vectors of a sample of at most ``max_rows`` full texts.
    If there are no labels, the model predicts a probability of 0.5.
    """
    vectors = fit_word_vectors(docs)
    sample = repartition_for_parallelism(
        sample_by_label(docs, labels, max_rows), "doc_id"
    )
    pooled_col = apply_text_udf(partial(pooled, vectors=vectors), "array<double>")
    sample = collect_sample(sample.withColumn("pooled", pooled_col).drop("text"))
    if not len(sample):
        identity_scaling = np.zeros(POOLED_WIDTH), np.ones(POOLED_WIDTH)
        return QualityModel(vectors, *identity_scaling, np.zeros(PARAMETERS), 1.0)

    inputs = np.stack(sample["pooled"].to_numpy())
    good = sample["label"].to_numpy() > 0
    centre = inputs.mean(axis=0)
    scale = inputs.std(axis=0) + 0.01
    inputs = (inputs - centre) / scale
    importance = compute_importance_weights(sample)
    holdout = (
        np.where(good, np.cumsum(good), np.cumsum(~good)) % CALIBRATION_STRIDE == 0
    )
    network = _train(inputs[~holdout], good[~holdout], importance[~holdout], penalty)
    _, logits = _forward(network, inputs[holdout])
    temperature = fit_temperature(logits, good[holdout], importance[holdout])
    return QualityModel(vectors, centre, scale, network, temperature)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, the probability ``score`` and ``predicted`` (0 or 1) for each row.

    Null, empty and blank texts score zero, and long texts are not truncated. Duplicate rows get the
    same score, other columns are ignored, and empty input produces an empty result.
    """
    score = apply_text_udf(partial(_scores, model=model), "double").alias("score")
    scored = repartition_for_parallelism(
        docs.select("doc_id", "text"), "doc_id"
    ).select("doc_id", score)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_temperature(
    logits: np.ndarray, good: np.ndarray, importance: np.ndarray
) -> float:
    """Return the temperature that minimises log loss, or 1.0 if either class is missing.

    Platt's label smoothing prevents overconfidence on a small, perfectly classified sample.
    """
    if good.all() or not good.any():
        return 1.0
    targets = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))

    def objective(log_temperature: np.ndarray) -> tuple[float, np.ndarray]:
        scaled_logits = logits * np.exp(-log_temperature)
        loss, grad_logits = _log_loss(scaled_logits, targets, importance)
        return loss, np.array([-grad_logits @ scaled_logits])

    return float(np.exp(minimise(objective, np.zeros(1), tolerance=1e-8)[0]))


def network_loss(
    network: np.ndarray,
    inputs: np.ndarray,
    good: np.ndarray,
    importance: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Compute the network's L2-regularised log loss and its gradient by backpropagation."""
    hidden, logits = _forward(network, inputs)
    loss, grad_logits = _log_loss(logits, good, importance)
    grad_hidden = np.outer(grad_logits, _unpack_layers(network)[2]) * (1 - hidden**2)
    grads = (
        inputs.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        grad_logits @ hidden,
        grad_logits.sum(),
    )
    gradient = np.concatenate(grads, axis=None)
    return loss + penalty / 2 * (network @ network), gradient + penalty * network


def _unpack_layers(
    network: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return the hidden layer's weights and biases, followed by the output layer's."""
    rows = network[:-1].reshape(-1, HIDDEN_UNITS)
    return rows[:-2], rows[-2], rows[-1], network[-1]


def _forward(network: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weights, biases, output_weights, output_bias = _unpack_layers(network)
    hidden = np.tanh(inputs @ weights + biases)
    return hidden, hidden @ output_weights + output_bias


def _log_loss(
    logits: np.ndarray, targets: np.ndarray, importance: np.ndarray
) -> tuple[float, np.ndarray]:
    losses = np.logaddexp(0, logits) - targets * logits
    return importance @ losses, importance * (sigmoid(logits) - targets)


def _train(
    inputs: np.ndarray, good: np.ndarray, importance: np.ndarray, penalty: float
) -> np.ndarray:
    initial_params = np.random.default_rng(0).normal(0, POOLED_WIDTH**-0.5, PARAMETERS)
    objective = partial(
        network_loss, inputs=inputs, good=good, importance=importance, penalty=penalty
    )
    return minimise(objective, initial_params, tolerance=1e-3)


def _scores(texts: list[str], model: QualityModel) -> np.ndarray:
    inputs = np.array(pooled(texts, model.vectors))
    _, logits = _forward(model.network, (inputs - model.centre) / model.scale)
    return sigmoid(logits / model.temperature) * inputs.any(axis=1)
