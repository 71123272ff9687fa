"""Tests for language identification with a conditional random field, using synthetic languages."""

import random
import zlib
from functools import partial
from itertools import product

import numpy as np
import pytest

from staylens.llm import jobs
from staylens.llm.language import (
    Features,
    chain_loss,
    fit_languages,
    forward_backward,
    identify_languages,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    assert_gradient,
    documents,
    generate_text,
    words,
)
from tests.support import collect_by_key, frame, read_rows, values


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    rows = [
        (n, generate_text(rng, 10, lang), lang, None)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [(98, None, "dd", ""), (99, "unlabelled", None, "")]
    return fit_languages(frame(spark, DOCUMENT_SCHEMA, rows))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(2)
    lengths = np.array([2, 0, 4, 1, 4])
    scores = 3 * rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    log_normaliser = 0
    for rows in filter(len, np.split(np.arange(len(scores)), np.cumsum(lengths))):
        paths = np.array(list(product(range(3), repeat=len(rows))))
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        weights = np.exp(scores[rows, paths].sum(axis=1) + transition_scores)
        log_normaliser += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[rows, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    result = forward_backward(scores, lengths, transitions)
    assert all(map(np.allclose, result, (marginals, transition_counts, log_normaliser)))


def test_chain_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    features = Features(np.arange(9) % 4, np.arange(12) % 4, rng.integers(5, size=12))
    labels = np.arange(9) // 3
    lengths = np.array([4, 5])
    loss = partial(
        chain_loss, words=features, truth=labels, lengths=lengths, penalty=0.5
    )
    assert_gradient(loss, rng.normal(size=8 * 3))


def test_detects_word_level_language_switches_and_disambiguates_by_context(
    spark, model
):
    rng = random.Random(11)
    segments = [
        ("bb", "Schung en en berkeit " + " ".join(words(rng, 15, "bb")) + " zwau"),
        ("aa", " ".join(words(rng, 4, "aa"))),
        ("cc", "lhação deos en en véqu inção"),
    ]
    text = "😀 12, " + " - ".join(segment for _, segment in segments) + "!"
    (row,) = identify_languages(documents(spark, [text]), model).collect()
    assert [(lang, text[start:end]) for start, end, lang in row.spans] == segments
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(20 / 30, abs=0.03))
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(12)
    long_text = generate_text(rng, 1_000, "aa") + generate_text(rng, 3_000, "cc")
    result = values(
        identify_languages(
            documents(spark, [None, "", "12 ... ½", long_text, "ж"]), model
        )
    )
    assert [row[1:] for row in result[:3]] == [("und", 0, [])] * 3
    assert result[3][1:3] == ("cc", pytest.approx(0.75, abs=0.02))
    assert result[4][1] in SYLLABLES


@pytest.mark.parametrize("lang, predicted", [(None, "und"), ("aa", "aa")])
def test_fewer_than_two_languages(spark, lang, predicted):
    docs = frame(spark, DOCUMENT_SCHEMA, [(1, "kari", lang, None)])
    assert values(identify_languages(docs, fit_languages(docs)), "lang_pred") == [
        predicted
    ]


def test_job_is_accurate_on_held_out_documents(spark, small_dir):
    predictions = collect_by_key(jobs.document_languages(spark, small_dir), "doc_id")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in read_rows(small_dir, "documents")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.95
    )
