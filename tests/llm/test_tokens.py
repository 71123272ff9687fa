"""Tests for the tokeniser, stratified sampling and optimiser shared by the classifiers."""

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from staylens.llm import tokens
from staylens.llm.learning import (
    collect_texts,
    sample_by_label,
    minimise,
    compute_importance_weights,
)
from staylens.llm.tokens import Tokens, apply_text_udf
from tests.llm.corpus import documents
from tests.support import frame, values


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAéÉß7中 \t\n.!-😀́\x00", max_size=30), max_size=5))
def test_tokens_match_reference_regex_and_hash_case_insensitively(texts):
    tokenised = Tokens(texts)
    joined = "\n".join(texts)
    token_texts = [
        joined[start:end]
        for start, end in zip(tokenised.start, tokenised.end, strict=True)
    ]
    pattern = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"
    expected = [
        (n, word)
        for n, text in enumerate(texts)
        for word in regex.findall(pattern, text)
    ]
    assert list(zip(tokenised.text, token_texts, strict=True)) == expected
    hashes = tokenised.hashes(tokenised.start, tokenised.end)
    lowercased = [word.lower() for word in token_texts]
    assert (
        len(set(zip(hashes, lowercased, strict=True)))
        == len(set(hashes))
        == len(set(lowercased))
    )


def test_splits_sentences_at_terminal_punctuation_newlines_and_document_boundaries():
    texts = ['It costs 3.50 now. "Really?" Yes\nno', "", "一。二"]
    tokenised = Tokens(texts)
    joined = "\n".join(texts)
    bounds = tokenised.sentence_bounds()
    spans = zip(
        tokenised.start[bounds[:-1]], tokenised.end[bounds[1:] - 1], strict=True
    )
    sentences = [joined[start:end] for start, end in spans]
    assert sentences == ["It costs 3.50 now.", '"Really?"', "Yes", "no", "一。", "二"]


def test_text_udf_preserves_texts_across_chunks_and_handles_invalid_utf8(
    spark, monkeypatch
):
    monkeypatch.setattr(tokens, "CHUNK_CHARACTERS", 10)
    docs = documents(spark, [None, "", "abc", "x" * 50, "de", "f"]).coalesce(1)
    # Deliberately inject an invalid UTF-8 byte.
    malformed_df = docs.withColumn(
        "text", expr("if(text = 'f', string(x'66ff'), text)")
    )
    lengths = apply_text_udf(lambda texts: [len(text) for text in texts], "int").alias(
        "length"
    )
    assert values(malformed_df.select(lengths), "length") == [0, 0, 2, 2, 3, 50]


def test_sample_is_bounded_balanced_and_deterministic(spark):
    docs = documents(spark, ["ten chars."] * 1_000)
    rows = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(2_000)] + [
        (1, None),
        (None, 1),
    ]
    labels = frame(spark, "doc_id long, label int", rows)
    sample = collect_texts(sample_by_label(docs, labels, 100), 10**6)
    is_minority = sample["label"].to_numpy() == 1
    assert len(sample) == 100 and 35 < is_minority.sum() < 65
    assert np.isclose(compute_importance_weights(sample)[is_minority].sum(), 10)
    truncated_sample = collect_texts(
        sample_by_label(docs.union(docs), labels.repartition(4), 100), 305
    )
    assert truncated_sample["doc_id"].to_pylist() == sample["doc_id"].to_pylist()[:30]


def test_optimiser_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(gradient)

    assert np.allclose(
        minimise(rosenbrock, np.array([-1.2, 1.0]), tolerance=1e-12), 1, atol=1e-4
    )
