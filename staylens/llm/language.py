"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams and lexicon membership. Learned transition
scores model switches between languages, and the forward-backward algorithm combines both into
per-word marginal probabilities. Labels are document-level, so training sequences are built by
concatenating spans from different texts.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.learning import collect_texts, sample_by_label, minimise
from staylens.llm.tokens import (
    LETTER,
    Tokens,
    concat_ranges,
    apply_text_udf,
    find_sorted_indices,
)
from staylens.operators.sizing import repartition_for_parallelism

UNDETERMINED = "und"
AFFIX_LENGTHS = (1, 2, 3)
NGRAM_LENGTHS = (1, 3)
SPELLING_BUCKETS = 2**16
# Minimum document frequency for a word to enter a language's lexicon. The word is still excluded
# if its relative frequency is over ten times higher in another language.
MIN_LEXICON_TEXTS = 3
MEAN_SPAN_WORDS = 25
SEQUENCE_WORDS = 100

PREDICTION_SCHEMA = "struct<lang_pred:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>"


class Lexicons(NamedTuple):
    """Sorted word hashes (``words``) and a word-by-language membership matrix (``listed``)."""

    words: np.ndarray
    listed: np.ndarray


class LanguageModel(NamedTuple):
    """A CRF with feature-by-language ``weights`` and language-to-language ``transitions``."""

    languages: list[str]
    lexicons: Lexicons
    weights: np.ndarray
    transitions: np.ndarray


class Features(NamedTuple):
    """Each word's ``spelling`` index, plus sparse pairs of spelling (``owner``) and ``feature``."""

    spelling: np.ndarray
    owner: np.ndarray
    feature: np.ndarray


def fit_languages(
    docs: DataFrame,
    max_rows: int = 2_000,
    max_characters: int = 2_000_000,
    penalty: float = 3.0,
) -> LanguageModel:
    """Train the language identifier on documents with a non-null ``lang``.

    Training uses a language-balanced sample of at most ``max_rows`` untruncated texts totalling at
    most ``max_characters``. If there are no labelled words, the model has no languages.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = collect_texts(sample_by_label(docs, labels, max_rows), max_characters)
    return _train(sample["text"].to_pylist(), sample["label"].to_numpy(), penalty)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and the language ``spans`` for each row.

    The score is the expected fraction of words in the predicted language; ties are broken
    alphabetically. A span has ``start``, ``end`` (code points, end exclusive) and ``lang``. Null
    texts and texts without letters get 'und' with score zero, as do all texts if the model has no
    languages. Long texts are decoded as a single sequence. Duplicate rows get identical results,
    other columns are ignored, and empty input produces an empty result.
    """
    prediction = apply_text_udf(
        partial(_predict_languages, model=model), PREDICTION_SCHEMA
    ).alias("verdict")
    texts = repartition_for_parallelism(docs.select("doc_id", "text"), "doc_id")
    return texts.select("doc_id", prediction).select("doc_id", "verdict.*")


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute per-word marginals, expected transition counts and the summed log-normalisers.

    ``scores`` has one row per word of the concatenated sequences, whose sizes are ``lengths``.
    Words are packed by position so that each time step is vectorised across all sequences.
    """
    position = concat_ranges(lengths)
    batch_sizes = np.bincount(position)
    starts = np.cumsum(batch_sizes) - batch_sizes
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_idx = starts[position] + np.repeat(length_rank, lengths)
    steps = [
        (slice(prev, prev + n), slice(curr, curr + n))
        for prev, curr, n in np.column_stack(
            [starts[:-1], starts[1:], batch_sizes[1:]]
        ).tolist()
    ]
    word_idx = np.empty_like(packed_idx)
    word_idx[packed_idx] = np.arange(len(packed_idx))

    row_max = reduce(np.maximum, scores.T)
    trans = np.exp(transitions)
    emissions = np.exp(scores - row_max[:, None]).take(word_idx, axis=0)
    ones = np.ones((len(trans), 1))
    scale = emissions @ ones
    alpha = emissions / scale
    for prev, curr in steps:
        unscaled = alpha[prev] @ trans * emissions[curr]
        scale[curr] = total = unscaled @ ones
        alpha[curr] = unscaled / total
    beta = np.ones_like(scores)
    weighted_beta = emissions / scale
    for prev, curr in reversed(steps):
        beta[prev] = message = weighted_beta[curr] @ trans.T
        weighted_beta[prev] *= message

    tail = slice(batch_sizes[0], None)
    expected = (
        alpha.take(packed_idx[word_idx[tail] - 1], axis=0).T
        @ weighted_beta[tail]
        * trans
    )
    return (
        (alpha * beta).take(packed_idx, axis=0),
        expected,
        np.log(scale).sum() + row_max.sum(),
    )


def chain_loss(
    point: np.ndarray,
    words: Features,
    truth: np.ndarray,
    lengths: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Compute the L2-regularised negative log-likelihood of the true labels and its gradient.

    ``point`` is the flattened parameter vector: the weight rows followed by the transition rows.
    """
    num_langs = truth.max() + 1
    weights, transitions = np.split(point.reshape(-1, num_langs), [-num_langs])
    scores = _word_scores(words, weights)
    residuals, expected, log_normaliser = forward_backward(scores, lengths, transitions)
    next_idx = np.flatnonzero(concat_ranges(lengths))
    true_idx = (np.arange(len(truth)), truth)
    observed = np.bincount(
        truth[next_idx - 1] * num_langs + truth[next_idx], minlength=num_langs**2
    )
    loss = log_normaliser - scores[true_idx].sum() - observed @ transitions.ravel()
    residuals[true_idx] -= 1
    spelling_grad = _sum_rows(residuals, true_idx[0], words.spelling)
    weight_grad = _sum_rows(spelling_grad, words.owner, words.feature, len(weights))
    gradient = np.append(weight_grad, expected.ravel() - observed)
    return loss + penalty / 2 * (point @ point), gradient + penalty * point


def _sum_rows(
    matrix: np.ndarray, rows: np.ndarray, bins: np.ndarray, size: int = 0
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(bins, col.take(rows), size) for col in matrix.T.copy()]
    )


def _word_scores(words: Features, weights: np.ndarray) -> np.ndarray:
    return _sum_rows(weights, words.feature, words.owner).take(words.spelling, axis=0)


def _extract_features(
    tokens: Tokens, words: np.ndarray, lexicons: Lexicons
) -> Features:
    """Extract hashed affixes, hashed n-grams and lexicon membership for each distinct spelling."""
    spelling, start, end = tokens.spellings(words)
    spelling_ids = np.arange(len(start))
    substrings = []
    for length in AFFIX_LENGTHS:
        substrings.append((spelling_ids, start, np.minimum(start + length, end)))
        substrings.append((spelling_ids, np.maximum(end - length, start), end))
    for length in NGRAM_LENGTHS:
        ngram_counts = np.maximum(end - start - length + 1, 0)
        ngram_start = np.repeat(start, ngram_counts) + concat_ranges(ngram_counts)
        substrings.append(
            (np.repeat(spelling_ids, ngram_counts), ngram_start, ngram_start + length)
        )
    row_ids = [ids for ids, _, _ in substrings]
    buckets = [
        (tokens.hashes(sub_start, sub_end, salt) % SPELLING_BUCKETS).astype(np.int64)
        for salt, (_, sub_start, sub_end) in enumerate(substrings, 1)
    ]
    lexicon_idx = find_sorted_indices(lexicons.words, tokens.hashes(start, end))
    matched_ids = np.flatnonzero(lexicon_idx >= 0)
    match_idx, language = np.nonzero(lexicons.listed[lexicon_idx[matched_ids]])
    row_ids.append(matched_ids[match_idx])
    buckets.append(SPELLING_BUCKETS + language)
    return Features(spelling, np.concatenate(row_ids), np.concatenate(buckets))


def _predict_languages(texts: list[str], model: LanguageModel) -> list[tuple]:
    tokens = Tokens(texts)
    words = np.flatnonzero(tokens.kind == LETTER)
    undetermined = (UNDETERMINED, 0.0, [])
    if not model.languages or not len(words):
        return [undetermined] * len(texts)
    text_ids = tokens.text[words]
    lengths = np.bincount(text_ids, minlength=len(texts))
    scores = _word_scores(
        _extract_features(tokens, words, model.lexicons), model.weights
    )
    marginals, _, _ = forward_backward(scores, lengths, model.transitions)

    predicted = marginals.argmax(axis=1)
    spans_by_text = [[] for _ in texts]
    span_starts = np.flatnonzero(
        np.diff(text_ids * len(model.languages) + predicted, prepend=-1)
    )
    for first, last in zip(
        span_starts, np.append(span_starts[1:], len(words)) - 1, strict=True
    ):
        offset = tokens.text_start[text_ids[first]]
        start = tokens.start[words[first]] - offset
        end = tokens.end[words[last]] - offset
        spans_by_text[text_ids[first]].append(
            (start, end, model.languages[predicted[first]])
        )
    totals = _sum_rows(marginals, np.arange(len(words)), text_ids, len(texts))
    return [
        (
            (model.languages[total.argmax()], total.max() / total.sum(), spans)
            if spans
            else undetermined
        )
        for total, spans in zip(totals, spans_by_text, strict=True)
    ]


def _train(texts: list[str], labels: np.ndarray, penalty: float) -> LanguageModel:
    tokens = Tokens(texts)
    words = _shuffle_spans(np.flatnonzero(tokens.kind == LETTER), tokens.text)
    languages, truth = np.unique(
        labels.astype(str)[tokens.text[words]], return_inverse=True
    )
    num_langs = len(languages)
    if not num_langs:
        empty = np.empty((0, 0))
        return LanguageModel([], Lexicons(np.empty(0, np.uint64), empty), empty, empty)
    lexicons = _build_lexicons(tokens, words, truth)
    lengths = np.bincount(np.arange(len(words)) // SEQUENCE_WORDS)
    features = _extract_features(tokens, words, lexicons)

    # Unseen features keep zero weight, so exclude them from the optimisation. Precondition by
    # scaling down the steps for frequent features, to which the loss is far more sensitive.
    active_features, feature_ids = np.unique(features.feature, return_inverse=True)
    features = features._replace(feature=feature_ids)
    counts = np.bincount(feature_ids, np.bincount(features.spelling)[features.owner])
    scale = (
        np.repeat(np.append(counts, np.bincount(truth)) + 100 * penalty, num_langs)
        ** -0.5
    )

    def scaled_loss(point: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = chain_loss(point * scale, features, truth, lengths, penalty)
        return loss, gradient * scale

    params = (
        minimise(scaled_loss, np.zeros(len(scale)), tolerance=1e-3) * scale
    ).reshape(-1, num_langs)
    weights = np.zeros((SPELLING_BUCKETS + num_langs, num_langs))
    weights[active_features] = params[:-num_langs]
    return LanguageModel(languages.tolist(), lexicons, weights, params[-num_langs:])


def _shuffle_spans(words: np.ndarray, token_text_ids: np.ndarray) -> np.ndarray:
    """Split the words into random-length spans and shuffle the spans."""
    rng = np.random.default_rng(0)
    is_text_start = np.diff(token_text_ids[words], prepend=-1) > 0
    span_ids = np.cumsum(is_text_start | (rng.random(len(words)) < 1 / MEAN_SPAN_WORDS))
    return words[np.argsort(rng.random(len(words) + 1)[span_ids], kind="stable")]


def _build_lexicons(tokens: Tokens, words: np.ndarray, truth: np.ndarray) -> Lexicons:
    hashes = tokens.hashes(tokens.start[words], tokens.end[words])
    vocab, word_ids = np.unique(hashes, return_inverse=True)
    _, first_in_text = np.unique(
        tokens.text[words] * len(vocab) + word_ids, return_index=True
    )
    doc_freq, rel_freq = np.zeros((2, len(vocab), truth.max() + 1))
    np.add.at(doc_freq, (word_ids[first_in_text], truth[first_in_text]), 1)
    np.add.at(rel_freq, (word_ids, truth), 1 / np.bincount(truth)[truth])
    in_lexicon = (doc_freq >= MIN_LEXICON_TEXTS) & (
        10 * rel_freq >= rel_freq.max(axis=1, keepdims=True)
    )
    return Lexicons(vocab[in_lexicon.any(axis=1)], in_lexicon[in_lexicon.any(axis=1)])
