"""Jobs that evaluate deployed models from their logged decision scores.

An evaluation case is a log row with seven finite scores whose booking has a valid rating.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from staylens.functions.ratings import valid_rating
from staylens.operators import metrics, scoring
from staylens.operators.joins import skew_aware_join
from staylens.sources.tables import Tables


def score_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid decision score vector to rating probabilities and a predicted rating."""
    predictions = scoring.extract_logged_probabilities(
        Tables(spark, data_dir).read("model_scores")
    )
    return predictions.select("score_id", "model_name", "probabilities", "ml_rating")


def rating_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix of true versus predicted ratings."""
    return metrics.confusion_counts(_load_labelled_predictions(Tables(spark, data_dir)))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall, F1 and support per rating and on average."""
    return metrics.class_report(_load_labelled_predictions(Tables(spark, data_dir)))


def roc_auc_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per model and rating, counting ties as 0.5."""
    return metrics.compute_roc_auc(_load_labelled_predictions(Tables(spark, data_dir)))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per model, hotel and rating without ranking the predictions."""
    tables = Tables(spark, data_dir)
    predictions = _load_labelled_predictions(
        tables, tables.rules.display("hotel").alias("hotel")
    )
    return metrics.sketched_roc_areas(predictions, per=["model_name", "hotel"])


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by 0.6 * weighted F1 + 0.4 * weighted ROC AUC."""
    return metrics.rank_models(_load_labelled_predictions(Tables(spark, data_dir)))


def booking_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each scored booking in one line: service level, guest comment and risk scores."""
    scored = _load_scored_bookings(Tables(spark, data_dir), "comments")
    return scoring.add_booking_narrative(scored).select(
        "score_id", "row_id", "predicted_rating", "sla_risk", "risk_score", "narrative"
    )


def _load_scored_bookings(tables: Tables, *booking_columns: Column | str) -> DataFrame:
    scores = scoring.extract_logged_probabilities(tables.read("model_scores")).filter(
        "row_id IS NOT NULL"
    )
    bookings = tables.bookings.select("row_id", *booking_columns)
    return skew_aware_join(scores, bookings, ["row_id"], "inner", "score_id")


def _load_labelled_predictions(tables: Tables, *booking_columns: Column) -> DataFrame:
    scored = _load_scored_bookings(
        tables, valid_rating().alias("label"), *booking_columns
    )
    return scored.filter("label IS NOT NULL").withColumnRenamed(
        "ml_rating", "predicted"
    )
