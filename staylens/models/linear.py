"""Logistic regression and linear SVM classifiers backed by MLlib."""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get

from staylens.operators.sizing import repartition_deterministically, task_count_for_rows
from staylens.session import run_concurrently
from staylens.sources import files
from staylens.sources.store import Store

log = logging.getLogger(__name__)

# Fits normally stop at the tolerance. This limit stops one that fails to converge, with a warning.
MAX_ITERATIONS = 2_000
TOLERANCE = 1e-3
# Features with a smaller L2 norm over all rows, such as a rare word in a long comment, are scaled
# up to this. Unscaled, they get almost no weight, yet the solver needs five times the iterations.
SMALLEST_NORM = 0.5
ROWS_PER_TASK = (25_000, 2_000_000)
# Training sets up to this size are ordered deterministically. Larger ones are read as stored, since
# a shuffle and sort would write every vector twice more just to make the last digits reproducible.
ORDERED_ROWS = 200_000
# Each fit caches its own copy of the rows, and all copies together should stay below this.
CACHED_ROWS_PER_CORE = 1_000_000
SCALED = "_scaled_inputs"


@dataclass
class Logistic:
    """Multinomial logistic regression on features multiplied by ``scales``."""

    model: LogisticRegressionModel
    scales: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        classes: int,
        rows: int,
        max_iterations: int = MAX_ITERATIONS,
    ) -> "Logistic":
        """Fit on examples with ``row_id``, ``features``, ``label`` and ``weight`` columns."""
        params = _settings(rows, max_iterations)
        learner = LogisticRegression(family="multinomial", probabilityCol="", **params)
        scales = _compute_feature_scales(examples)
        return cls(_fit(learner, _scaled(examples, "features", scales), rows), scales)

    def with_scores(self, rows: DataFrame, features: str, output: str) -> DataFrame:
        """Add each class's logit."""
        return _with_margins(
            self.model, _scaled(rows, features, self.scales), output
        ).drop(SCALED)

    def save(self, store: Store) -> None:
        """Save the model in MLlib format, along with the feature scales."""
        with store.publish("logistic") as folder:
            self.model.save(f"{folder}/model")
        store.write_arrays("scales", scales=self.scales)

    @classmethod
    def load(cls, store: Store) -> "Logistic":
        """Load the model and feature scales from the store."""
        model = LogisticRegressionModel.load(f"{store.location('logistic')}/model")
        return cls(model, **store.read_arrays("scales"))


@dataclass
class OneAgainstRestSvm:
    """One-vs-rest classifier with one linear SVM per class.

    PySpark's ``OneVsRestModel`` is avoided because it combines scores in row-at-a-time Python UDFs.
    """

    models: list[LinearSVCModel]
    scales: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        classes: int,
        rows: int,
        max_iterations: int = MAX_ITERATIONS,
    ) -> "OneAgainstRestSvm":
        """Fit the SVMs concurrently within the cache budget, on the columns ``Logistic`` uses."""
        spark = examples.sparkSession
        scales = _compute_feature_scales(examples)
        scaled_df = _scaled(examples, "features", scales)
        concurrency = min(max_concurrent_fits(spark, rows), classes)

        def fit_binary(label: int) -> LinearSVCModel:
            binary_df = scaled_df.withColumn(
                "label", (col("label") == label).cast("int")
            )
            return _fit(
                LinearSVC(**_settings(rows, max_iterations)),
                binary_df,
                rows,
                concurrency,
            )

        jobs = [partial(fit_binary, label) for label in range(classes)]
        return cls(run_concurrently(spark, *jobs, at_once=concurrency), scales)

    def with_scores(self, rows: DataFrame, features: str, output: str) -> DataFrame:
        """Add each class's decision score."""
        margin_cols = [f"_margins{label}" for label in range(len(self.models))]
        rows = _scaled(rows, features, self.scales)
        for model, name in zip(self.models, margin_cols, strict=True):
            rows = _with_margins(model, rows, name)
        positive_class_margins = array(*[get(name, 1) for name in margin_cols])
        return rows.withColumn(output, positive_class_margins).drop(
            *margin_cols, SCALED
        )

    def save(self, store: Store) -> None:
        """Save the models in MLlib format, along with the feature scales."""
        with store.publish("svm") as folder:
            jobs = [
                partial(m.save, f"{folder}/models/{k:03d}")
                for k, m in enumerate(self.models)
            ]
            run_concurrently(store.spark, *jobs)
        store.write_arrays("scales", scales=self.scales)

    @classmethod
    def load(cls, store: Store) -> "OneAgainstRestSvm":
        """Load the models and feature scales from the store."""
        folder = f"{store.location('svm')}/models"
        names = files.list_folder(store.spark, folder)
        jobs = [partial(LinearSVCModel.load, f"{folder}/{name}") for name in names]
        return cls(run_concurrently(store.spark, *jobs), **store.read_arrays("scales"))


def max_concurrent_fits(spark: SparkSession, rows: int) -> int:
    """Return how many fits of this row count the cluster can cache concurrently, at least one."""
    return max(
        CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism // max(rows, 1), 1
    )


def _compute_feature_scales(examples: DataFrame) -> np.ndarray:
    (norms,) = examples.agg(Summarizer.normL2(col("features"), col("weight"))).first()
    # Round because the last digits depend on row order, and training would amplify the noise.
    return (SMALLEST_NORM / np.clip(norms.toArray(), 1e-3, SMALLEST_NORM)).round(3)


def _scaled(rows: DataFrame, features: str, scales: np.ndarray) -> DataFrame:
    scaler = ElementwiseProduct(scalingVec=Vectors.dense(scales), outputCol=SCALED)
    return scaler.setInputCol(features).transform(rows)


def _settings(rows: int, max_iterations: int) -> dict:
    """Return estimator params for a unit L2 penalty on the summed loss, without standardisation.

    Standardising would regularise a rare word as weakly as a common one.
    """
    return {
        "featuresCol": SCALED,
        "weightCol": "weight",
        "predictionCol": "",
        "regParam": 1 / rows,
        "standardization": False,
        "maxIter": max_iterations,
        "tol": TOLERANCE,
    }


def _fit(
    learner: LogisticRegression | LinearSVC,
    examples: DataFrame,
    rows: int,
    at_once: int = 1,
) -> LogisticRegressionModel | LinearSVCModel:
    spark = examples.sparkSession
    # Every task returns a full gradient in every iteration, so avoid small partitions.
    num_tasks = task_count_for_rows(spark, rows / at_once, *ROWS_PER_TASK)
    train_df = (
        repartition_deterministically(examples, num_tasks)
        if rows <= ORDERED_ROWS
        else examples.coalesce(num_tasks)
    )
    model = learner.fit(train_df)
    iterations = model._java_obj.summary().totalIterations()
    if iterations < learner.getMaxIter():
        log.info("%s settled after %d iterations", type(learner).__name__, iterations)
    else:
        log.warning(
            "%s had not settled after %d iterations", type(learner).__name__, iterations
        )
    # Clear the training summary, which references the session. Once the session has used an
    # Observation, Spark 4.1 can no longer serialise it, so the model could not be sent to tasks.
    model._java_obj.setSummary(getattr(spark._jvm, "scala.Option").empty())
    return model


def _with_margins(
    model: LogisticRegressionModel | LinearSVCModel, rows: DataFrame, output: str
) -> DataFrame:
    scored_df = model.setRawPredictionCol(output).transform(rows)
    return scored_df.withColumn(output, vector_to_array(output))
