"""Tests for the three learners on synthetic data, and for tree splits against exhaustive search."""

import threading
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql.functions import count, lit

from staylens.models import boosting, linear, trees
from staylens.models.bundles import Bundles
from staylens.models.classifier import LEARNERS, Classifier
from staylens.models.linear import Logistic, OneAgainstRestSvm
from staylens.models.sparse import SparseRows
from staylens.sources import files
from staylens.sources.store import stage
from tests.support import frame, get_shuffle_write_bytes, values


def make_training_data(spark, features: np.ndarray, labels: np.ndarray):
    rows = list(
        zip(range(len(labels)), features.tolist(), labels.tolist(), strict=True)
    )
    df = frame(spark, "row_id int, point array<double>, label int", rows)
    return stage(
        df.selectExpr("*", "1D AS weight").withColumn(
            "features", array_to_vector("point")
        )
    )


def collect_column(df, column: str) -> np.ndarray:
    return np.array([row[1] for row in values(df, "row_id", column)])


@pytest.mark.parametrize("kind", LEARNERS)
def test_classifier_handles_rare_and_unseen_classes_and_round_trips(spark, store, kind):
    labels = np.repeat([0, 1, 3], [500, 400, 60])
    features = 3 * np.eye(4)[labels] + np.random.default_rng(2).normal(
        size=(len(labels), 4)
    )
    df = make_training_data(spark, features, labels)
    model = Classifier.fit(
        kind, df.filter("row_id % 2 = 0"), "features", "label", range(4)
    )
    probs = collect_column(model.transform(df), "probabilities")

    assert np.allclose(probs.sum(axis=1), 1) and not probs[:, 2].any()
    is_correct = (probs.argmax(axis=1) == labels)[1::2]
    assert all(is_correct[labels[1::2] == label].mean() > 0.8 for label in (0, 1, 3))
    model.save(store)
    assert np.allclose(
        collect_column(Classifier.load(store).transform(df), "probabilities"), probs
    )


def test_linear_model_predicts_in_session_with_observed_metrics(spark):
    df = make_training_data(spark, np.eye(2), np.arange(2))
    df.observe(Observation(), count("*")).collect()
    model = Classifier.fit("logistic", df, "features", "label", range(2))
    assert collect_column(model.transform(df), "probabilities").argmax(
        axis=1
    ).tolist() == [0, 1]


@pytest.mark.parametrize("learner", [Logistic, OneAgainstRestSvm])
def test_linear_fit_warns_only_when_not_converged(spark, caplog, learner):
    features = np.random.default_rng(3).normal(size=(200, 2))
    df = make_training_data(spark, features, features.argmax(axis=1))
    learner.fit(df, classes=2, rows=200)
    assert "not settled" not in caplog.text
    learner.fit(df, classes=2, rows=200, max_iterations=2)
    assert "not settled after 2 iterations" in caplog.text


def test_boosting_learns_nonlinear_boundary_independently_of_task_count(
    spark, monkeypatch
):
    features = np.random.default_rng(4).uniform(-1, 1, size=(8000, 3))
    labels = (np.abs(features[:, :2]) > 0.5).sum(axis=1)
    df = make_training_data(spark, features, labels)
    models = []
    cached_before = len(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr(boosting, "ROUNDS", 40)
    for num_tasks, rounds_per_snapshot in ((2, 30), (4, 7)):
        monkeypatch.setattr(
            boosting, "ROWS_PER_TASK", (6000 // num_tasks, 6000 // num_tasks)
        )
        monkeypatch.setattr(boosting, "ROUNDS_PER_SNAPSHOT", rounds_per_snapshot)
        models.append(
            boosting.BoostedTrees.fit(df.filter("row_id < 6000"), classes=3, rows=6000)
        )
    model, other = models
    assert np.array_equal(model.splits, other.splits) and np.array_equal(
        model.values, other.values
    )
    assert model.values.shape == (40, 3, 16)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    scores = collect_column(model.with_scores(df, "features", "scores"), "scores")
    assert (scores.argmax(axis=1) == labels)[6000:].mean() > 0.9


@pytest.mark.parametrize("other", [0, 4])
def test_single_tree_can_split_on_same_feature_twice_or_on_two_features(
    spark, monkeypatch, other
):
    features = np.random.default_rng(5).integers(0, 4, size=(1000, 5)).astype(float)
    labels = ((features[:, 0] >= 1) & (features[:, other] <= 1)).astype(int)
    df = make_training_data(spark, features, labels)
    monkeypatch.setattr(boosting, "ROUNDS", 1)
    model = boosting.BoostedTrees.fit(df, classes=2, rows=1000)
    scores = collect_column(model.with_scores(df, "features", "scores"), "scores")
    assert (scores.argmax(axis=1) == labels).sum() == 1000


def test_splits_maximise_gain_and_leaf_values_match_newton_step(spark, monkeypatch):
    rng = np.random.default_rng(6)
    features = rng.integers(-2, 3, size=(3000, 8)).astype(float)
    labels = (
        features[:, :4].sum(axis=1) + features[:, 5] ** 2 > rng.normal(2, 2, 3000)
    ).astype(int)
    monkeypatch.setattr(boosting, "ROUNDS", 6)
    model = boosting.BoostedTrees.fit(
        make_training_data(spark, features, labels), classes=2, rows=3000
    )
    leaves = trees.find_leaves(
        3000, *trees.encode_entries(SparseRows.from_dense(features)), model.splits
    )

    def compute_newton_step(rounds_done: int, mask: np.ndarray) -> tuple[float, float]:
        """Return the class 1 Newton step and loss reduction (-inf if the rows can't form a leaf)."""
        scores = np.zeros((2, 3000))
        trees.add_leaf_values(scores, leaves[:rounds_done], model.values[:rounds_done])
        probs = 1 / (1 + np.exp(scores[0] - scores[1]))[mask]
        gradient = (probs - labels[mask]).sum()
        hessian = probs @ (1 - probs) + boosting.L2
        below_min_hessian = 0 < hessian - boosting.L2 < boosting.MIN_LEAF_CURVATURE
        return -gradient / hessian, (
            -np.inf if below_min_hessian else gradient**2 / hessian
        )

    def compute_gain(rounds_done: int, mask: np.ndarray, right: np.ndarray) -> float:
        return sum(
            compute_newton_step(rounds_done, mask & side)[1] for side in (right, ~right)
        )

    for round_index, level in product(range(6), range(trees.DEPTH)):
        path, scan = (
            leaves[round_index, 1] >> (trees.DEPTH - level - 1),
            round_index + level,
        )
        rounds, columns = max(scan - trees.DEPTH + 1, 0), features.T
        for mask in (path // 2 == node for node in range(2**level)):
            gains = [
                compute_gain(rounds, mask, x >= edge)
                for x in columns
                for edge in range(-2, 3)
            ]
            assert compute_gain(rounds, mask, path % 2 == 1) == pytest.approx(
                max(gains), rel=1e-3
            )
    for round_index, leaf in product(range(6), range(trees.TREE_DEPTH)):
        step, _ = compute_newton_step(round_index, leaves[round_index, 1] == leaf)
        assert model.values[round_index, 1, leaf] == pytest.approx(
            0.05 * step, abs=1e-4
        )


def test_large_linear_fit_avoids_shuffle_and_produces_same_model(spark, monkeypatch):
    features = np.random.default_rng(7).normal(size=(4000, 40))
    df = make_training_data(spark, features[:, 1:], features[:, :2].argmax(axis=1))
    expected = Logistic.fit(df, classes=2, rows=4000).model.coefficientMatrix.toArray()
    monkeypatch.setattr(linear, "ORDERED_ROWS", 100)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    actual = Logistic.fit(df, classes=2, rows=4000).model.coefficientMatrix.toArray()
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < features.nbytes / 10
    assert np.allclose(actual, expected, atol=1e-6)


def test_svm_fits_run_sequentially_when_cache_budget_is_exceeded(spark, monkeypatch):
    original_fit, lock = linear._fit, threading.Lock()

    def fit_with_lock(*args):
        assert lock.acquire(blocking=False)
        model = original_fit(*args)
        lock.release()
        return model

    monkeypatch.setattr(linear, "_fit", fit_with_lock)
    monkeypatch.setattr(linear, "CACHED_ROWS_PER_CORE", 0)
    df = make_training_data(spark, np.eye(3), np.arange(3))
    model = OneAgainstRestSvm.fit(df, classes=3, rows=3, max_iterations=5)
    scores = collect_column(model.with_scores(df, "features", "scores"), "scores")
    assert scores.argmax(axis=1).tolist() == [0, 1, 2]


def test_shared_bins_preserve_trees_and_only_latest_snapshot_is_retained(
    spark, monkeypatch, tmp_path
):
    features = np.random.default_rng(8).normal(size=(1000, 4))
    df = make_training_data(spark, features, features[:, :3].argmax(axis=1))
    original_grow = boosting._grow
    monkeypatch.setattr(files, "shared_folder", lambda spark: str(tmp_path))
    scratch_dir = f"{tmp_path}/staylens"
    files_before = files.list_folder(spark, scratch_dir)

    def grow_with_snapshot_check(*args):
        assert len(files.list_folder(spark, scratch_dir)) == len(files_before) + 1
        original_grow(*args)

    monkeypatch.setattr(boosting, "_grow", grow_with_snapshot_check)
    monkeypatch.setattr(boosting, "ROUNDS", 5)
    monkeypatch.setattr(boosting, "ROUNDS_PER_SNAPSHOT", 3)
    model = boosting.BoostedTrees.fit(df, classes=3, rows=1000)
    monkeypatch.setattr(boosting, "SHARED_BINS", 5)
    other = boosting.BoostedTrees.fit(df, classes=3, rows=1000)
    assert np.array_equal(model.splits, other.splits) and np.array_equal(
        model.values, other.values
    )
    assert files.list_folder(spark, scratch_dir) == files_before


def test_histogram_scan_adds_dense_bins_once_and_sparse_bins_twice_for_four_levels(
    monkeypatch,
):
    update_counts = []

    def spy_add_at(target, indices, increments):
        update_counts.append(len(indices))
        np.add.at(target, indices, increments)

    numpy_spy = SimpleNamespace(**vars(np) | {"add": SimpleNamespace(at=spy_add_at)})
    monkeypatch.setattr(boosting, "np", numpy_spy)
    row = {"bins": np.arange(3, dtype="<i4").tobytes(), "label": 0, "weight": 1.0}
    histograms = boosting._build_histograms(
        [pa.RecordBatch.from_pylist([row | {"scores": [0.0, 0.0]}] * 10)],
        levels={0: 3, 1: 2, 2: 1, 3: 0},
        edges=np.arange(3) << trees.NUM_LEAVES | 1,
        fullest=np.array([1]),
        splits=np.full((4, 2, trees.TREE_DEPTH - 1), trees.NO_SPLIT),
        values=np.zeros((4, 2, trees.TREE_DEPTH)),
    )
    expected = np.zeros((2, trees.TREE_DEPTH - 1, 4, 2))
    expected[0, [0, 1, 3, 7]], expected[1, [0, 1, 3, 7]] = (-5, 2.5), (5, 2.5)
    assert np.array_equal(histograms, expected)
    assert sum(update_counts) == 10 * 2 * (2 + 2 * 2)


def test_feature_bundling_preserves_trees_and_reduces_sparse_entries(
    spark, monkeypatch
):
    rng = np.random.default_rng(9)
    indicators = rng.random((2000, 30)) < np.geomspace(0.9, 0.001, 30)
    features = np.hstack([rng.normal(size=(2000, 4)), indicators])
    df = make_training_data(
        spark, features, (features[:, :3] + 2 * features[:, [5, 9, 22]]).argmax(axis=1)
    )
    original_grow, entry_bytes = boosting._grow, []

    def spy_grow(partial_model, levels, batches_df, *args):
        table = pa.Table.from_batches(
            boosting._deserialise_batches(batches_df.toArrow().to_batches())
        )
        assert len(table) == 2000 and batches_df.count() == 1
        entry_bytes.append(sum(map(len, table["bins"].to_pylist())))
        original_grow(partial_model, levels, batches_df, *args)

    monkeypatch.setattr(boosting, "_grow", spy_grow)
    monkeypatch.setattr(boosting, "ROUNDS", 5)
    monkeypatch.setattr(boosting, "ROUNDS_PER_SNAPSHOT", 3)
    model = boosting.BoostedTrees.fit(df, classes=3, rows=2000)
    monkeypatch.setattr(boosting, "BUNDLED_ROWS_PER_TASK", 0)
    monkeypatch.setattr(boosting, "ROWS_PER_PASS", 70)
    other = boosting.BoostedTrees.fit(df, classes=3, rows=2000)
    assert np.array_equal(model.splits, other.splits) and np.array_equal(
        model.values, other.values
    )
    assert 0 < entry_bytes[-1] < entry_bytes[0] / 10


def test_bundle_packing_round_trips_bins():
    feature_ids = np.repeat([0, 1, 2, 4, 6], [9, 8, 16, 1, 1])
    edges = feature_ids << trees.NUM_LEAVES | np.arange(1, len(feature_ids) + 1)
    bundles = Bundles.choose(edges, np.append(np.full(33, 0.05), [0.9, 0.5]))
    cases = list(
        product([None, *range(17)], [None, *range(17, 33)], [None, 33], [None, 34])
    )
    expected = [
        (i, bin_id)
        for i, case in enumerate(cases)
        for bin_id in case
        if bin_id is not None
    ]
    packed, unbundled = bundles.pack(len(cases), *np.array(expected).T)
    indices, rows = np.nonzero(
        np.take_along_axis(bundles.hold, packed.T[bundles.bundle], axis=1)
    )
    assert sorted(zip(rows, bundles.bins[indices], strict=True)) == expected
    assert len(bundles) == 2 and not unbundled.any()


def test_binning_skips_only_features_below_min_leaf_weight(spark, monkeypatch):
    features = (np.arange(20)[:, None] < [3, 4]).astype(float)
    df = make_training_data(spark, features, features[:, 1].astype(int))
    high_weight_df, low_weight_df = (
        df.withColumn("weight", lit(w)) for w in (1.5, 0.5)
    )
    for weighted_df, feature_ids in (
        (df, [1]),
        (high_weight_df, [0, 1]),
        (low_weight_df, []),
    ):
        edges, _ = boosting._compute_bin_edges(weighted_df, 20)
        assert (edges >> trees.NUM_LEAVES + 1).tolist() == feature_ids
    monkeypatch.setattr(boosting, "ROUNDS", 1)
    assert (
        boosting.BoostedTrees.fit(df, 2, 20).splits[0, 0, 0]
        == 2 << trees.NUM_LEAVES | 1
    )
    assert (
        boosting.BoostedTrees.fit(low_weight_df, 2, 20).splits == trees.NO_SPLIT
    ).all()
