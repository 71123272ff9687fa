"""The 0 to 6 rating scale and the labels and risk metrics derived from it."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, get, when, zip_with

from staylens.functions.core import ColumnOrName, to_column, typed_literal, first_match
from staylens.functions.numbers import array_sum

# Inclusive rating range for each service level.
SERVICE_LEVELS = {"Bad": (0, 2), "Neutral": (3, 3), "Good": (4, 6)}

# Labels and risk percentages, indexed by rating (0 to 6).
RATING_LEVELS = (
    "Severe dissatisfaction",
    "Poor",
    "Needs Improvement",
    "Average",
    "Positive",
    "Very Good",
    "Excellent",
)
RATING_RISKS = (100, 90, 75, 60, 40, 20, 0)

UNKNOWN_CLIENT = "Client - unknown"


def valid_rating(rating: ColumnOrName = "rating") -> Column:
    """Return the rating's absolute value, or null if that is not an integer from 0 to 6."""
    rating = to_column(rating)
    return when(rating.isin(*range(-6, 7)), F.abs(rating).cast("int"))


def has_service_level(rating: ColumnOrName, level: str) -> Column:
    """Check whether a valid rating is in the given service level ('Bad', 'Neutral' or 'Good')."""
    return to_column(rating).between(*SERVICE_LEVELS[level])


def service_label(rating: ColumnOrName) -> Column:
    """Return the service level of a valid rating, or 'Unknown' for null."""
    return first_match(
        [(has_service_level(rating, level), level) for level in SERVICE_LEVELS],
        "Unknown",
    )


def service_level_counts(rating: ColumnOrName, prefix: str = "") -> list[Column]:
    """Return ``bad``, ``neutral`` and ``good`` aggregates counting the rows per service level."""
    return [
        count_if(has_service_level(rating, level)).alias(prefix + level.lower())
        for level in SERVICE_LEVELS
    ]


def rating_level(rating: ColumnOrName) -> Column:
    """Return the label for a rating."""
    return get(typed_literal(RATING_LEVELS, "array<string>"), to_column(rating))


def review_segment(avg_rating: ColumnOrName) -> Column:
    """Segment clients by average rating. Only exactly 3 is neutral, so 2.5 counts as good."""
    mean = to_column(avg_rating)
    cases = [
        (mean.isNull(), UNKNOWN_CLIENT),
        (mean <= 2, "Client - bad review"),
        (mean == 3, "Client - neutral review"),
    ]
    return first_match(cases, "Client - good review")


def risk_segment(bad_rate: ColumnOrName) -> Column:
    """Assign a client's risk segment based on their proportion of bad ratings."""
    rate = to_column(bad_rate)
    return first_match(
        [(rate >= 0.5, "high-risk"), (rate >= 0.2, "medium-risk")], "low-risk"
    )


def bad_client_score(flag: ColumnOrName, bad_rate: ColumnOrName) -> Column:
    """Compute a 0 to 1 score from the worst-client flag (70%) and the bad rate (30%)."""
    return 0.7 * to_column(flag) + 0.3 * to_column(bad_rate)


def rating_cap(is_flagged: Column, bad_rate: ColumnOrName) -> Column:
    """Return the upper bound on a client's predicted rating, given their rating history."""
    rate = to_column(bad_rate)
    return first_match([(is_flagged, 3), (rate >= 0.8, 4), (rate >= 0.6, 5)], 6)


def sla_risk(probabilities: ColumnOrName) -> Column:
    """Compute the expected risk from the seven rating probabilities, rounded to one decimal."""
    risks = typed_literal(RATING_RISKS, "array<double>")
    return F.round(
        array_sum(zip_with(probabilities, risks, lambda p, risk: p * risk)), 1
    )


def risk_score(rating: ColumnOrName, expected_risk: ColumnOrName) -> Column:
    """Combine the predicted rating's risk (60%) and expected risk (40%), rounded to one decimal."""
    rating_risk = get(typed_literal(RATING_RISKS, "array<double>"), to_column(rating))
    return F.round(0.6 * rating_risk + 0.4 * to_column(expected_risk), 1)
