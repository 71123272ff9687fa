"""Common learner wrapper: class balancing, probabilities over fixed labels, and persistence."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, zeroifnull

from staylens.functions.core import typed_literal, translate, evaluate_once
from staylens.functions.numbers import softmax
from staylens.models.boosting import BoostedTrees
from staylens.models.linear import Logistic, OneAgainstRestSvm
from staylens.sources.store import Store

log = logging.getLogger(__name__)

LEARNERS = {"logistic": Logistic, "svm": OneAgainstRestSvm, "boosted": BoostedTrees}


@dataclass
class Classifier:
    """A learner of the given ``kind``, fitted on the ``seen`` subset of all possible ``labels``.

    If fewer than two labels were seen, training is skipped and ``learner`` is None.
    """

    kind: str
    features: str
    labels: list
    seen: list
    learner: Logistic | OneAgainstRestSvm | BoostedTrees | None

    @classmethod
    def fit(
        cls,
        kind: str,
        rows: DataFrame,
        features: str,
        label_col: str,
        labels: Sequence,
        count_col: str | None = None,
    ) -> "Classifier":
        """Train with balanced class weights on the rows whose ``label_col`` is in ``labels``.

        Rows must have a unique ``row_id``. ``count_col`` optionally names a frequency weight
        column: the number of identical rows that each row represents.
        """
        labelled = rows.filter(col(label_col).isin(list(labels)))
        frequency = col(count_col) if count_col else lit(1)
        counts = dict(labelled.groupBy(label_col).agg(F.sum(frequency)).collect())
        seen = [label for label in labels if label in counts]
        total = sum(counts.values())
        if len(seen) < 2:
            log.warning(
                "Nothing to learn for %s: the only labels are %s", label_col, seen
            )
            return cls(kind, features, list(labels), seen, None)

        label_str = col(label_col).cast("string")
        label_to_idx = {str(label): idx for idx, label in enumerate(seen)}
        class_weights = {
            str(label): total / (len(seen) * counts[label]) for label in seen
        }
        train_df = labelled.withColumns(
            {
                "features": col(features),
                "label": translate(label_str, label_to_idx, "int"),
                "weight": translate(label_str, class_weights, "double") * frequency,
            }
        )
        learner = LEARNERS[kind].fit(train_df, len(seen), total)
        return cls(kind, features, list(labels), seen, learner)

    def transform(
        self, rows: DataFrame, output_col: str = "probabilities"
    ) -> DataFrame:
        """Add one probability per label: the softmax of the scores, or 0 for unseen labels."""
        if self.learner is None:
            candidates = self.seen or self.labels
            uniform_probs = [
                (label in candidates) / len(candidates) for label in self.labels
            ]
            return rows.withColumn(
                output_col, typed_literal(uniform_probs, "array<double>")
            )
        probs = softmax("_scores")
        if self.seen != self.labels:
            indices = [
                self.seen.index(label) if label in self.seen else -1
                for label in self.labels
            ]
            probs = evaluate_once(
                probs, lambda c: array(*[zeroifnull(get(c, i)) for i in indices])
            )
        scored = self.learner.with_scores(rows, self.features, "_scores")
        return scored.withColumn(output_col, probs).drop("_scores")

    def save(self, store: Store) -> None:
        """Save the learner and its label metadata to the store."""
        if self.learner:
            self.learner.save(store)
        store.write_record(
            "classes", {k: v for k, v in vars(self).items() if k != "learner"}
        )

    @classmethod
    def load(cls, store: Store) -> "Classifier":
        """Load a classifier written by ``save``."""
        metadata = store.read_record("classes")
        learner = (
            LEARNERS[metadata["kind"]].load(store)
            if len(metadata["seen"]) > 1
            else None
        )
        return cls(**metadata, learner=learner)
