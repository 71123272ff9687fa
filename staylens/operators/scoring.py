"""Business rules for model scoring: request preparation, rating caps and risk scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, least, lit, lower, when
from pyspark.sql.types import StringType

from staylens.functions import narratives, ratings
from staylens.functions.numbers import all_finite, argmax, clamp, finite, softmax
from staylens.functions.statuses import valid_outcome, standardise_status
from staylens.functions.text import (
    decimal_text,
    normalise_text,
    null_to_empty,
    trim_text,
)
from staylens.operators.categories import FORM_BLANKS
from staylens.operators.columns import conform_to_schema
from staylens.operators.dedup import drop_redeliveries
from staylens.schema import CATEGORIES, RATINGS, REQUEST_TYPES
from staylens.sources.rules import CategoryRules

MISSING_PLACEHOLDER = "unknown"


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, fill defaults, standardise statuses and reconcile ``is_canceled``."""
    requests = conform_to_schema(
        drop_redeliveries(requests, "request_id"), REQUEST_TYPES
    )
    blanks = lit(list(FORM_BLANKS))

    def fill_missing(name: str) -> Column:
        value = null_to_empty(trim_text(name))
        return when(
            array_contains(blanks, lower(value)), MISSING_PLACEHOLDER
        ).otherwise(value)

    is_text = isinstance(requests.schema["is_canceled"].dataType, StringType)
    input_flag = (decimal_text if is_text else finite)("is_canceled").cast("double")
    status_flag = (valid_outcome("reservation_status") == "canceled").cast("double")
    return requests.withColumns(
        {
            "client_email": null_to_empty(normalise_text("client_email")),
            **{name: fill_missing(name) for name in CATEGORIES},
            "reservation_status": standardise_status(
                lower(fill_missing("reservation_status"))
            ),
            "comments": null_to_empty("comments"),
        }
    ).withColumn(
        "is_canceled",
        coalesce(status_flag, F.abs(clamp(input_flag, 0.0, 1.0)), lit(0.0)),
    )


def declared_request_status() -> Column:
    """Return the outcome declared by a prepared request, or null if there is none."""
    return when(col("is_canceled") == 1, "canceled").otherwise(
        valid_outcome("reservation_status")
    )


def known_booking_status(rules: CategoryRules) -> Column:
    """Return a raw booking's outcome from its status, falling back to its cancellation flag."""
    recorded_status = valid_outcome(
        standardise_status(normalise_text("reservation_status"))
    )
    return coalesce(recorded_status, when(rules.cancel_flag() == 1, "canceled"))


def extract_logged_probabilities(scores: DataFrame) -> DataFrame:
    """Keep log rows with seven finite decision scores; add ``probabilities`` and ``ml_rating``."""
    return scores.filter(all_finite("rating_scores", len(RATINGS))).withColumns(
        {
            "probabilities": softmax("rating_scores"),
            "ml_rating": argmax("rating_scores"),
        }
    )


def add_risk_scores(scored: DataFrame, cap_col: str | None = None) -> DataFrame:
    """Add ``predicted_rating``, ``sla_risk`` and ``risk_score`` to rows with probabilities.

    The prediction is ``ml_rating``, capped at the value of ``cap_col`` if given.
    """
    rating = least("ml_rating", cap_col) if cap_col else col("ml_rating")
    return scored.withColumns(
        {"predicted_rating": rating, "sla_risk": ratings.sla_risk("probabilities")}
    ).withColumn("risk_score", ratings.risk_score("predicted_rating", "sla_risk"))


def add_booking_narrative(scored: DataFrame) -> DataFrame:
    """Add the uncapped risk scores and the one-line ``narrative`` to scored bookings."""
    narrative = narratives.booking_narrative(
        "predicted_rating", "comments", "sla_risk", "risk_score"
    )
    return add_risk_scores(scored).withColumn("narrative", narrative)
