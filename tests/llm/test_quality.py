"""Tests for random indexing and the quality classifier. The low-quality text is synthetic."""

import random
from functools import partial

import numpy as np
import pytest

from staylens.llm import jobs, quality
from staylens.llm.learning import sigmoid
from staylens.llm.quality import (
    fit_quality,
    fit_temperature,
    network_loss,
    score_quality,
)
from staylens.llm.random_indexing import (
    compute_context_vectors,
    build_index_vectors,
    pooled,
    token_row_indices,
)
from staylens.llm.tokens import Tokens
from staylens.models.sparse import l2_normalise_rows
from tests.llm.corpus import assert_gradient, documents, generate_text, words
from tests.support import collect_by_key, frame, read_rows, values

LABEL_SCHEMA = "doc_id long, label int"


def test_context_vectors_sum_neighbour_index_vectors_across_documents(spark):
    rng = random.Random(13)
    texts = [generate_text(rng, 2) for _ in range(30)] + ["alone", "", None]
    index_vectors = build_index_vectors()
    expected = np.zeros_like(index_vectors)
    for text in filter(None, texts):
        rows = token_row_indices(Tokens([text], fold_case=False))
        for position, row in enumerate(rows):
            expected[row] += (
                index_vectors[rows[max(position - 2, 0) : position + 3]].sum(axis=0)
                - index_vectors[row]
            )
    assert np.allclose(
        compute_context_vectors(documents(spark, texts)),
        l2_normalise_rows(expected),
        atol=1e-6,
    )


def test_pooling():
    vectors = l2_normalise_rows(build_index_vectors())
    vector_a, vector_b = vectors[token_row_indices(Tokens(["a b"], fold_case=False))]
    empty_features, features = pooled(["", "a a a b"], vectors)
    assert not empty_features.any()
    assert np.allclose(
        features, [*(3 * vector_a + vector_b) / 4, (2 + vector_a @ vector_b) / 4]
    )


def test_network_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(4)
    inputs = rng.normal(size=(9, quality.POOLED_WIDTH))
    labels = np.arange(9) < 4
    loss = partial(
        network_loss, inputs=inputs, good=labels, importance=rng.random(9), penalty=0.3
    )
    assert_gradient(loss, rng.normal(0, 0.2, quality.PARAMETERS), range(-100, 20))


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(5)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < sigmoid(logits)
    assert fit_temperature(3 * logits, labels, np.ones(20_000)) == pytest.approx(
        3, rel=0.05
    )


def test_distinguishes_prose_from_symbols_and_repetition_on_unlabelled_texts(spark):
    rng = random.Random(14)
    text_factories = [
        lambda: generate_text(rng, 8),
        lambda: generate_text(rng, 8, "bb"),
        lambda: " ### ".join(words(rng, 50)),
        lambda: " ".join(
            word for word in generate_text(rng, 2).split() for _ in range(9)
        ),
    ]
    texts = [text_factories[n % 4]() for n in range(400)] + [
        generate_text(rng, 20_000),
        None,
        "",
        " ",
    ]
    docs = documents(spark, texts)
    model = fit_quality(
        docs, frame(spark, LABEL_SCHEMA, [(n, int(n % 4 < 2)) for n in range(300)])
    )
    predictions = collect_by_key(score_quality(docs, model), "doc_id")
    assert sum(predictions[n].predicted == (n % 4 < 2) for n in range(300, 401)) >= 99
    assert [predictions[n].score for n in (401, 402, 403)] == [0, 0, 0]


def test_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, ["some words"])
    model = fit_quality(docs, frame(spark, LABEL_SCHEMA, []))
    assert values(score_quality(docs, model), "score") == [0.5]


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    predictions = collect_by_key(jobs.quality_scores(spark, medium_dir), "doc_id")
    labels = [
        row
        for row in read_rows(medium_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].predicted == row["quality"] for row in labels]
        )
        > 0.95
    )
