"""Reservation status standardisation, and overriding predictions with known outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, when

from staylens.functions.core import ColumnOrName, translate
from staylens.schema import STATUS_PROBABILITY_COLUMNS, STATUSES

# Alternative spellings mapped to the three canonical statuses.
STATUS_SYNONYMS = {
    "cancelled": "canceled",
    "checkout": "check-out",
    "check out": "check-out",
    "noshow": "no-show",
    "no show": "no-show",
}


def standardise_status(status: ColumnOrName) -> Column:
    """Map a normalised status to its canonical spelling, leaving other values unchanged."""
    return coalesce(translate(status, STATUS_SYNONYMS, "string"), status)


def valid_outcome(status: ColumnOrName) -> Column:
    """Return a normalised status if it is one of the three valid outcomes, otherwise null."""
    return translate(status, {name: name for name in STATUSES}, "string")


def status_percentages(
    probabilities: ColumnOrName, override: Column | None = None
) -> list[Column]:
    """Return each status's percentage to one decimal. A non-null ``override`` status gets 100%."""
    percentages = []
    for index, (status, name) in enumerate(
        zip(STATUSES, STATUS_PROBABILITY_COLUMNS, strict=True)
    ):
        pct = F.round(100 * get(probabilities, index), 1)
        if override is not None:
            pct = (
                when(override == status, 100.0)
                .when(override != status, 0.0)
                .otherwise(pct)
            )
        percentages.append(pct.alias(name))
    return percentages
