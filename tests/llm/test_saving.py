"""Tests for saving and loading the classifiers. The texts and labels are synthetic."""

import random

import numpy as np
import pytest

from staylens.llm.language import LanguageModel, fit_languages, identify_languages
from staylens.llm.quality import fit_quality, score_quality
from staylens.llm.saving import load_model, save_model
from staylens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.support import frame, values

CLASSIFIERS = {
    "toxicity": (fit_toxicity, score_toxicity),
    "quality": (fit_quality, score_quality),
    "language": (lambda docs, _: fit_languages(docs), identify_languages),
}


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_save_load_round_trip_preserves_model_and_scores(spark, store, name):
    rng, (fit, score) = random.Random(19), CLASSIFIERS[name]
    rows = [
        (n, generate_text(rng, 3, lang), lang, None)
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    docs = frame(spark, DOCUMENT_SCHEMA, rows).coalesce(1)
    model = fit(docs, docs.selectExpr("doc_id", "int(lang = 'aa') AS label"))
    save_model(store, name, model)
    loaded = load_model(store, name, type(model))
    np.testing.assert_equal(loaded, model)
    assert values(score(docs, loaded)) == values(score(docs, model))


def test_load_rejects_mismatched_model_type(store):
    save_model(
        store, "model", ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    )
    with pytest.raises(ValueError, match="no LanguageModel"):
        load_model(store, "model", LanguageModel)
