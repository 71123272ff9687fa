"""Tests for numeric and rating imputation against a row-level reference and holdout data."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from staylens.models import imputer as imputing
from staylens.models.imputer import ChainedImputer
from staylens.plans import imputation
from staylens.plans.cleaning_sql import (
    CLEAN_BOOKINGS,
    DEDUP_BOOKINGS,
    ENCODE_CATEGORIES,
)
from staylens.schema import MEASURES
from tests.support import bookings, numbered, read_rows, values


def test_chained_imputation_matches_row_level_least_squares(spark, awkward_dir):
    raw_pdf = pd.DataFrame(read_rows(awkward_dir, "bookings")).set_index("row_id")[
        list(MEASURES)
    ]
    observed = raw_pdf.astype(float).abs().replace(np.inf, np.nan)
    missing = observed.isna()
    imputed = observed.fillna(observed.mean())
    for name in sorted(MEASURES, key=lambda name: (missing[name].sum(), name)) * 10:
        features = imputed.drop(columns=name).assign(intercept=1)
        is_observed = ~missing[name]
        coefficients = np.linalg.lstsq(
            features[is_observed], imputed[name][is_observed]
        )[0]
        imputed.loc[missing[name], name] = features[missing[name]] @ coefficients

    actual = {
        row[:2]: row[2]
        for row in values(imputation.impute_numeric_chained(spark, awkward_dir))
    }
    assert actual == pytest.approx(
        imputed[missing].stack().to_dict(), rel=1e-3, abs=1e-3
    )


def test_saved_imputer_fills_columns_that_had_no_nulls_in_training(spark, store):
    training_rows = [
        {"adults": n, "adr": 50.0 * n + 20, "babies": 0} for n in range(1, 6)
    ]
    ChainedImputer.fit(bookings(spark, training_rows)).save(store)
    new_df = bookings(
        spark,
        [{"adults": -9, "adr": math.inf}, {"adults": 1, "adr": -3.0, "babies": 2}],
    )
    imputed = values(
        ChainedImputer.load(store).transform(new_df),
        "row_id",
        "adr",
        "babies",
        "lead_time",
    )
    assert imputed == [
        (1, pytest.approx(470), pytest.approx(0), None),
        (2, 3.0, 2.0, None),
    ]


@pytest.mark.parametrize(("rating", "final"), [(99, None), (-4, 4)])
def test_fill_missing_ratings_with_zero_or_one_valid_rating(
    spark, make_dir, caplog, rating, final
):
    data_dir = make_dir(
        bookings=numbered([{"rating": rating}, {"comments": "fine stay"}])
    )
    assert (
        values(imputation.fill_missing_ratings(spark, data_dir), "final_rating")
        == [final] * 2
    )
    assert ("no valid rating" in caplog.text) == (final is None)


@pytest.mark.slow
def test_comment_model_beats_majority_baseline_on_holdout(spark, medium_dir):
    scores = imputation.evaluate_comment_model(spark, medium_dir).toArrow().to_pandas()
    assert (abs(scores.support - 0.2 * scores.rated_rows) <= 1).all()
    assert scores.support.sum() == scores.predicted_count.sum()
    assert np.allclose(scores.recall_score, scores.correct_count / scores.support)
    max_prior = scores.support.max() / scores.support.sum()
    assert (
        np.average(scores.f1, weights=scores.support)
        >= 2 * max_prior**2 / (1 + max_prior) + 0.2
    )


def test_batch_moments_returns_one_row_per_missingness_pattern():
    batch = pa.record_batch(
        {"z0": [1.0, 0.0, 3.0], "z1": [2.0, 5.0, 4.0], "pattern": [0, 1, 0]}
    )
    (moments,) = imputing._batch_moments([batch, batch.slice(0, 0)])
    assert moments.to_pydict() == {
        "pattern": [0, 1],
        "products": [[10, 14, 20], [0, 0, 25]],
    }
