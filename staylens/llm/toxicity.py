"""Toxicity classification by multiple-instance learning: a document is toxic if any sentence is.

A logistic model scores each sentence by its words and their stems, and noisy-or combines the
scores: P(document) = 1 - product(1 - P(sentence)). Labels are document-level, so training infers
which sentences are toxic, and the fitted model can then identify them. Weights are non-negative,
so benign words cannot offset toxic ones, and an L1 penalty keeps them sparse.
The penalty is adaptive (Zou, "The Adaptive Lasso"): words with weaker evidence of toxicity are
penalised more, which avoids overfitting to rare words in mislabelled documents.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from staylens.llm.learning import (
    collect_texts,
    sample_by_label,
    minimise,
    compute_importance_weights,
    sigmoid,
)
from staylens.llm.tokens import (
    LETTER,
    Tokens,
    chunk_texts,
    apply_text_udf,
    find_sorted_indices,
)
from staylens.operators.sizing import repartition_for_parallelism

THRESHOLD = 0.7
TOXIC_SENTENCE_THRESHOLD = 0.5
STEM_LENGTHS = (3, 5)
# Assumed probability that an annotator notices a toxic sentence. At 1.0, a single insult would
# fully explain a label, and the model would not learn from the others in the same document.
NOTICED = 0.5
# A Gaussian prior keeps the bias (a neutral sentence's log-odds) strongly negative. Short training
# texts barely constrain it, but its effect accumulates over thousands of sentences in a long text.
BIAS_MEAN, BIAS_VARIANCE = -16.0, 1.0
# Initial log-odds for the sentence bias and the noisy-or leak (a label no sentence explains).
INITIAL_LOG_ODDS = (-8.0, -5.0)
# This evidence floor caps the adaptive penalties, which keeps the fit well conditioned.
MIN_EVIDENCE = 0.05

PREDICTION_SCHEMA = (
    "struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>"
)


class ToxicityModel(NamedTuple):
    """Sorted word and stem hashes, their weights, and the bias (a neutral sentence's log-odds)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class SentenceBags(NamedTuple):
    """Bags of sentences: sparse (``feature``, ``sentence``) pairs and each sentence's text index."""

    feature: np.ndarray
    sentence: np.ndarray
    text: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5_000,
    max_characters: int = 16_000_000,
    penalty: float = 0.0005,
) -> ToxicityModel:
    """Fit the classifier on ``labels`` (``doc_id`` and ``label``: 1 for toxic, otherwise 0).

    Training samples at most ``max_rows`` full texts, totalling at most ``max_characters``.
    ``penalty`` is the L1 strength per sampled text, before dividing by each feature's evidence.
    If there are no toxic examples, the model scores everything zero.
    """
    sample = collect_texts(sample_by_label(docs, labels, max_rows), max_characters)
    toxic = sample["label"].to_numpy() > 0
    if not toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    return _train(sample["text"], toxic, compute_importance_weights(sample), penalty)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` (0 or 1) and flagged ``sentences`` for each row.

    Each sentence has ``start`` and ``end`` offsets (code points, end exclusive) and a ``score``. It
    is flagged if it scores at least 0.5 or is the top-scoring sentence of a text predicted toxic.
    Null and empty texts score zero, and long texts are not truncated. Duplicate rows get the same
    score, other columns are ignored, and empty input produces an empty result.
    """
    texts = repartition_for_parallelism(docs.select("doc_id", "text"), "doc_id")
    return texts.select(
        "doc_id", _prediction_column(model, threshold).alias("verdict")
    ).select(
        "doc_id",
        "verdict.score",
        (col("verdict.score") >= threshold).cast("int").alias("predicted"),
        "verdict.sentences",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows that score below the threshold, preserving all columns and avoiding a shuffle."""
    return docs.where(_prediction_column(model, threshold)["score"] < threshold)


def noisy_or_loss(
    point: np.ndarray,
    bags: SentenceBags,
    toxic: np.ndarray,
    importance: np.ndarray,
    penalty: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Compute the penalised negative log-likelihood of the document labels and its gradient.

    ``point`` holds the square root of each weight, which keeps weights non-negative and makes the
    L1 penalty smooth. Its last two entries are the bias and the leak (the log-odds of a label that
    no sentence explains). Without the leak, label noise would make every long text look toxic.
    """
    sqrt_weights, (bias, leak) = point[:-2], point[-2:]
    probs = sigmoid(
        bias
        + np.bincount(bags.sentence, (sqrt_weights**2)[bags.feature], len(bags.text))
    )
    log_survival = np.bincount(bags.text, np.log1p(-NOTICED * probs), len(toxic))
    hazard = np.logaddexp(0, leak) - log_survival
    doc_probs = np.maximum(-np.expm1(-hazard), 1e-300)
    grad_prior = (bias - BIAS_MEAN) / BIAS_VARIANCE
    loss = importance @ np.where(toxic, -np.log(doc_probs), hazard)
    loss += (penalty * sqrt_weights) @ sqrt_weights + grad_prior * (
        bias - BIAS_MEAN
    ) / 2
    grad_hazard = importance * np.where(toxic, 1 - 1 / doc_probs, 1)
    grad_logits = (
        grad_hazard[bags.text] * NOTICED * probs * (1 - probs) / (1 - NOTICED * probs)
    )
    grad_weights = (
        np.bincount(bags.feature, grad_logits[bags.sentence], len(sqrt_weights))
        + penalty
    )
    grad_log_odds = [grad_logits.sum() + grad_prior, grad_hazard.sum() * sigmoid(leak)]
    return loss, np.append(2 * sqrt_weights * grad_weights, grad_log_odds)


def _prediction_column(model: ToxicityModel, threshold: float) -> Column:
    return apply_text_udf(
        partial(_score_texts, model=model, threshold=threshold), PREDICTION_SCHEMA
    )


def _score_texts(
    texts: list[str], model: ToxicityModel, threshold: float
) -> list[tuple]:
    tokens = Tokens(texts)
    bounds = tokens.sentence_bounds()
    text_ids = tokens.text[bounds[:-1]]
    sentence_ids, term_ids, features = _words(tokens, bounds)
    weights = np.append(model.weights, 0)[
        find_sorted_indices(model.features, features)
    ].sum(axis=0)
    logits = model.bias + np.bincount(sentence_ids, weights[term_ids], len(text_ids))
    scores = 1 - np.exp(-np.bincount(text_ids, np.logaddexp(0, logits), len(texts)))

    probs = sigmoid(logits)
    max_probs = np.zeros(len(texts))
    np.maximum.at(max_probs, text_ids, probs)
    is_top_toxic = (scores[text_ids] >= threshold) & (probs == max_probs[text_ids])
    starts = tokens.start[bounds[:-1]] - tokens.text_start[text_ids]
    ends = tokens.end[bounds[1:] - 1] - tokens.text_start[text_ids]
    flagged_sentences = [[] for _ in texts]
    for index in np.flatnonzero(is_top_toxic | (probs >= TOXIC_SENTENCE_THRESHOLD)):
        flagged_sentences[text_ids[index]].append(
            (starts[index], ends[index], probs[index])
        )
    return list(zip(scores, flagged_sentences, strict=True))


def _words(
    tokens: Tokens, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (sentence id, term id) pairs and each term's word and stem hashes.

    Words are deduplicated per sentence, so repeating a benign word cannot make it toxic.
    """
    word_indices = np.flatnonzero(tokens.kind == LETTER)
    sentence_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[word_indices]
    term_ids, start, end = tokens.spellings(word_indices)
    sentence_ids, term_ids = np.divmod(
        pd.unique(sentence_ids * len(start) + term_ids), len(start)
    )
    stems = [
        tokens.hashes(start, np.minimum(end, start + n), salt=n) for n in STEM_LENGTHS
    ]
    return sentence_ids, term_ids, np.stack([tokens.hashes(start, end), *stems])


def _iter_hashed_bags(texts: pa.ChunkedArray) -> Iterator[SentenceBags]:
    """Yield sentence bags for each chunk, with hashed features and global text indices."""
    text_offset = 0
    for chunk in chunk_texts(texts):
        tokens = Tokens(chunk)
        bounds = tokens.sentence_bounds()
        sentence_ids, term_ids, features = _words(tokens, bounds)
        text_ids = text_offset + tokens.text[bounds[:-1]]
        yield SentenceBags(
            features[:, term_ids].ravel(),
            np.tile(sentence_ids, len(features)),
            text_ids,
        )
        text_offset += len(chunk)


def _compute_feature_evidence(texts: pa.ChunkedArray, toxic: np.ndarray) -> pd.Series:
    """Return each feature's toxic/clean document frequency log-ratio, minus two standard errors."""
    chunk_counts = []
    for bags in _iter_hashed_bags(texts):
        codes, hashes = pd.factorize(bags.feature)
        pairs = pd.unique(codes * len(toxic) + bags.text[bags.sentence])
        feature_ids, text_ids = np.divmod(pairs, len(toxic))
        class_counts = [
            np.bincount(feature_ids, mask[text_ids]) for mask in (toxic, ~toxic)
        ]
        chunk_counts.append(
            pd.DataFrame(np.column_stack(class_counts), hashes, ["toxic", "clean"])
        )
    doc_freq = pd.concat(chunk_counts).groupby(level=0).sum() + 0.5
    ratio = doc_freq.toxic / doc_freq.clean * ((~toxic).sum() + 1) / (toxic.sum() + 1)
    return np.log(ratio) - 2 * np.sqrt(1 / doc_freq.toxic + 1 / doc_freq.clean)


def _build_bags(texts: pa.ChunkedArray, features: np.ndarray) -> SentenceBags:
    """Build sentence bags for all texts, keeping only ``features`` and encoding them as indices."""
    parts, sentence_offset = [], 0
    for bags in _iter_hashed_bags(texts):
        feature_ids = pd.Index(features).get_indexer(bags.feature)
        in_vocab = feature_ids >= 0
        parts.append(
            SentenceBags(
                feature_ids[in_vocab],
                sentence_offset + bags.sentence[in_vocab],
                bags.text,
            )
        )
        sentence_offset += len(bags.text)
    return SentenceBags(*map(np.concatenate, zip(*parts, strict=True)))


def _train(
    texts: pa.ChunkedArray, toxic: np.ndarray, importance: np.ndarray, penalty: float
) -> ToxicityModel:
    """Fit weights for features significantly more frequent in toxic texts; others stay zero."""
    evidence = _compute_feature_evidence(texts, toxic)
    selected_evidence = evidence[evidence > 0]
    features = selected_evidence.index.to_numpy(np.uint64)
    bags = _build_bags(texts, features)
    penalties = (
        penalty * len(toxic) / np.maximum(selected_evidence.to_numpy(), MIN_EVIDENCE)
    )
    objective = partial(
        noisy_or_loss, bags=bags, toxic=toxic, importance=importance, penalty=penalties
    )
    params = minimise(
        objective,
        np.append(np.sqrt(selected_evidence), INITIAL_LOG_ODDS),
        tolerance=1e-6,
    )
    return ToxicityModel(features, params[:-2] ** 2, params[-2])
