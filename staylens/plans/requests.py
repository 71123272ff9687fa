"""Jobs for the scoring form: field options, request preparation and response generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from staylens.functions import narratives
from staylens.functions.core import first_match
from staylens.functions.numbers import all_finite, softmax
from staylens.functions.ratings import rating_level
from staylens.functions.statuses import status_percentages
from staylens.models.clients import ClientHistory
from staylens.models.feedback import SIMILAR_COMMENTS, FeedbackIndex
from staylens.operators import scoring
from staylens.operators.categories import build_form_options
from staylens.operators.dedup import drop_redeliveries
from staylens.operators.joins import skew_aware_join
from staylens.operators.sizing import repartition_for_parallelism
from staylens.schema import CATEGORIES, STATUS_PROBABILITY_COLUMNS, STATUSES
from staylens.session import run_concurrently
from staylens.sources.store import stage
from staylens.sources.tables import Tables


def list_form_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values, with captions, that the scoring form should offer for each field."""
    tables = Tables(spark, data_dir)
    return build_form_options(
        repartition_for_parallelism(tables.bookings), tables.rules
    )


def prepare_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw form requests into complete model inputs, one row per request."""
    return _load_prepared_requests(Tables(spark, data_dir)).select(
        "request_id",
        "client_email",
        *CATEGORIES,
        "reservation_status",
        "is_canceled",
        "comments"
    )


def request_client_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's client risk and rating cap from its inputs and the client history."""
    tables = Tables(spark, data_dir)
    history = ClientHistory.fit(tables.bookings, tables.rules)
    return history.assess(_load_requests(tables)).select(
        "request_id",
        "email_known",
        "history_count",
        "avg_rating",
        "cancel_rate",
        "client_bad_rate",
        "is_top_bad_client",
        "bad_client_score",
        "max_rating",
    )


def request_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the capped rating, SLA risk and risk score for each logged request score."""
    tables = Tables(spark, data_dir)
    client_risk = ClientHistory.fit(tables.bookings).assess(_load_requests(tables))
    scores = _join_request_scores(
        tables, client_risk.select("request_id", "max_rating")
    )
    return scoring.add_risk_scores(
        scoring.extract_logged_probabilities(scores), "max_rating"
    ).select(
        "score_id",
        "request_id",
        "ml_rating",
        "predicted_rating",
        rating_level("predicted_rating").alias("rating_level"),
        "sla_risk",
        "risk_score",
    )


def request_status_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation, check-out and no-show probabilities for each logged request score.

    ``basis`` is 'declared' if they come from a status given in the request, 'model' if they come
    from the model scores, or 'none' if neither is available, in which case all three are 0.
    """
    tables = Tables(spark, data_dir)
    request_statuses = _load_prepared_requests(tables).select(
        "request_id", scoring.declared_request_status().alias("known")
    )
    declared_status = col("known")
    has_valid_scores = all_finite("status_scores", len(STATUSES))
    basis = first_match(
        [(declared_status.isNotNull(), "declared"), (has_valid_scores, "model")], "none"
    )
    return (
        _join_request_scores(tables, request_statuses)
        .withColumn("chances", when(has_valid_scores, softmax("status_scores")))
        .select(
            "score_id",
            "request_id",
            basis.alias("basis"),
            *status_percentages("chances", declared_status)
        )
        .fillna(0.0, list(STATUS_PROBABILITY_COLUMNS))
    )


def similar_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent comments among historical bookings similar to each request.

    Bookings with the requested rating are filtered by each of the twelve categories in order.
    A filter is skipped if the request's value is unknown or no remaining booking matches it.
    """
    feedback = _find_similar_feedback(Tables(spark, data_dir), with_phrases=False)
    return feedback.select(
        "request_id", "matched_rows", "used_fallback", "similar_comments"
    )


def request_phrase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each request's similar feedback in one sentence built from its key phrases."""
    summary = narratives.phrase_summary("example_rating", "phrases")
    feedback = _find_similar_feedback(Tables(spark, data_dir), with_phrases=True)
    return feedback.select("request_id", "phrases", summary.alias("summary"))


def request_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each request's narrative: a rating headline, phrase summary and up to five examples."""
    narrative = narratives.request_narrative(
        "example_rating", "phrases", "similar_comments"
    )
    tables = Tables(spark, data_dir)
    return _find_similar_feedback(
        tables, with_phrases=True, listed=narratives.MAX_EXAMPLES
    ).select(
        "request_id",
        size(narratives.shown_examples("similar_comments")).alias("example_count"),
        narrative.alias("narrative"),
    )


def _load_requests(tables: Tables) -> DataFrame:
    return drop_redeliveries(tables.read("score_requests"), "request_id")


def _load_prepared_requests(tables: Tables) -> DataFrame:
    return scoring.prepare_requests(tables.read("score_requests"))


def _join_request_scores(tables: Tables, requests: DataFrame) -> DataFrame:
    scores = tables.read("model_scores").filter("request_id IS NOT NULL")
    return skew_aware_join(scores, requests, ["request_id"], "inner", "score_id")


def _find_similar_feedback(
    tables: Tables, with_phrases: bool, listed: int = SIMILAR_COMMENTS
) -> DataFrame:
    feedback_index, requests = run_concurrently(
        tables.spark,
        lambda: FeedbackIndex.fit(
            repartition_for_parallelism(tables.bookings), tables.rules
        ),
        lambda: stage(
            _load_prepared_requests(tables).select(
                "request_id", "example_rating", *CATEGORIES
            )
        ),
    )
    stop_words = tables.stop_words if with_phrases else None
    return feedback_index.similar(requests, "example_rating", stop_words, listed)
