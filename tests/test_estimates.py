"""Tests for the error bounds of sketch-based jobs and the correctness of exact ROC AUC."""

import numpy as np
import pytest

from staylens.operators import metrics
from staylens.plans import dashboard, evaluation, profiling
from staylens.plans.dashboard_sql import TAG_REACH_BY_HOTEL
from staylens.plans.evaluation_sql import ROC_AUC_BY_HOTEL
from staylens.plans.profiling_sql import COLUMN_VALUE_COUNTS
from tests.support import collect_by_key, frame, run_sql, values

PREDICTION_SCHEMA = (
    "model_name string, label int, predicted int, probabilities array<double>"
)


def collect_sql_rows(query: str, data_dir: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in run_sql(query, data_dir).to_pylist())


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_column_profile_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profile = collect_by_key(
        profiling.approx_column_profile(spark, data_dir), "column_name"
    )
    counts = run_sql(COLUMN_VALUE_COUNTS, data_dir).to_pandas()
    counts = counts.dropna(subset=["text_value", "number_value"], how="all")
    assert len(profile) == 33
    for name, exact in counts.groupby("column_name"):
        row = profile[name]
        assert row.value_count == exact.row_count.sum()
        assert row.approx_distinct == pytest.approx(len(exact), rel=0.03, abs=1)
        numbers = np.repeat(exact.number_value, exact.row_count).dropna()
        if numbers.empty:
            assert row.min_value is row.approx_median is row.max_value is None
        else:
            assert (row.min_value, row.max_value) == (numbers.min(), numbers.max())
            assert row.approx_median in set(numbers)
            assert (numbers <= row.approx_median).mean() >= 0.49
            assert (numbers >= row.approx_median).mean() >= 0.49


def test_approx_tag_reach_is_within_tolerance(spark, medium_dir):
    exact = collect_sql_rows(TAG_REACH_BY_HOTEL, medium_dir)
    estimated = values(dashboard.approx_tag_reach(spark, medium_dir))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.03, abs=1
    )


def test_approx_roc_auc_per_hotel_is_within_tolerance(spark, medium_dir):
    exact = collect_sql_rows(ROC_AUC_BY_HOTEL, medium_dir)
    estimated = values(evaluation.approx_roc_auc(spark, medium_dir))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], abs=0.005
    )


@pytest.mark.parametrize("step", [0.0, 1e-12, 1e-7, 1e-3])
def test_roc_auc_matches_pairwise_reference_for_nearly_equal_probabilities(spark, step):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 1500)
    levels = rng.integers(0, 60, 1500) + 25 * (labels == 0)
    rows = [
        ("m", label, 0, [0.5 + step * level])
        for label, level in zip(labels, levels, strict=True)
    ]
    predictions_df = frame(spark, PREDICTION_SCHEMA, rows)
    differences = (levels[labels == 0, None] - levels[labels == 1]) * step
    expected = (np.sign(differences).mean() + 1) / 2
    assert metrics.compute_roc_auc(predictions_df).first().roc_auc == pytest.approx(
        expected
    )
    approx_df = metrics.sketched_roc_areas(predictions_df, ["model_name"])
    assert approx_df.first().approx_auc == pytest.approx(expected, abs=0.003)


def test_rank_models_requires_all_ratings_for_auc_and_breaks_ties_by_name(spark):
    perfect_predictions = [
        (rating, rating, np.eye(7)[rating].tolist()) for rating in range(7)
    ]
    rows = [
        (name, *prediction) for name in "ba" for prediction in perfect_predictions
    ] + [("A", *prediction) for prediction in perfect_predictions[1:]]
    ranking_df = metrics.rank_models(frame(spark, PREDICTION_SCHEMA, rows))
    assert values(ranking_df, "model_rank", "model_name", "final_score") == [
        (1, "a", 1.0),
        (2, "b", 1.0),
        (3, "A", 0.6),
    ]
