"""Derived booking features: party composition, length of stay, bands and revenue.

Expressions access booking columns by name through ``reader``. The default takes absolute values,
which works for both raw and cleaned rows. For imputed rows, pass ``col`` to read values unchanged.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, try_add, try_divide, when, zeroifnull

from staylens.functions.core import first_match
from staylens.functions.numbers import magnitude

ColumnReader = Callable[[str], Column]

UNKNOWN = "Unknown"

# Band labels mapped to their inclusive upper bounds.
ADR_BANDS = {
    "Low value (≤100)": 100,
    "Mid value (100–500)": 500,
    "High value (500–1k)": 1000,
    "Premium (1K+)": math.inf,
}
CANCELLATION_BANDS = {
    "Low cancellation (≤3)": 3,
    "Medium cancellation (4–7)": 7,
    "High cancellation (7–10)": 10,
    "Very high cancellation (10+)": math.inf,
}
WAITING_BANDS = {
    "Short (0-7 days)": 7,
    "Mid (8–14 days)": 14,
    "Long (15–30 days)": 30,
    "Extreme Long (30+ days)": math.inf,
}
NIGHT_BANDS = {
    "Staycation stay (0-2 days)": 2,
    "Mid stay (2–4 days)": 4,
    "Mid stay (4–7 days)": 7,
    "Long stay (7–14 days)": 14,
    "Long stay (15–30 days)": 30,
    "Extreme Long stay (30+ days)": math.inf,
}

GUEST_GROUPS = ("Single", "Couple", "Family", "Group")

PARTY_COLUMNS = ("adults", "children", "babies")
REVENUE_COLUMNS = (
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adr",
    "previous_cancellations",
    "previous_bookings_not_canceled",
)


def assign_band(value: Column, bands: dict[str, float]) -> Column:
    """Return the label of the first band containing the value, or 'Unknown' for null."""
    return first_match(
        [(value <= bound, label) for label, bound in bands.items()], UNKNOWN
    )


def arrival_week() -> Column:
    """Encode the arrival year and week as YYYYWW (e.g. 202507), or 0 if either is invalid."""
    year = col("arrival_date_year")
    week = col("arrival_date_week_number")
    is_valid = year.between(1990, 2100) & week.between(1, 53)
    return when(is_valid, 100 * year + week).otherwise(0).cast("int")


def total_nights(reader: ColumnReader = magnitude) -> Column:
    """Add weekend and weekday nights, returning null if either is null."""
    return try_add(reader("stays_in_weekend_nights"), reader("stays_in_week_nights"))


def party_columns(reader: ColumnReader = magnitude) -> dict[str, Column]:
    """Return expressions for party size (``total_guests``) and party type (``guest_group``)."""
    adults, children, babies = (reader(name) for name in PARTY_COLUMNS)
    adults_only = (children == 0) & (babies == 0)
    is_single = (adults == 1) & adults_only
    is_couple = (adults == 2) & adults_only
    is_family = (children > 0) | (babies > 0)
    is_group = (adults >= 3) & adults_only
    cases = list(
        zip((is_single, is_couple, is_family, is_group), GUEST_GROUPS, strict=True)
    )
    minors = try_add(zeroifnull(children), zeroifnull(babies))
    return {
        "total_guests": try_add(zeroifnull(adults), minors),
        "guest_group": first_match(cases, UNKNOWN),
    }


def band_columns(reader: ColumnReader = magnitude) -> dict[str, Column]:
    """Bucket daily rate, previous cancellations, waiting time and length of stay into bands."""
    return {
        "adr_group": assign_band(reader("adr"), ADR_BANDS),
        "previous_cancellations_group": assign_band(
            reader("previous_cancellations"), CANCELLATION_BANDS
        ),
        "days_in_waiting_list_group": assign_band(
            reader("days_in_waiting_list"), WAITING_BANDS
        ),
        "total_nights_group": assign_band(total_nights(reader), NIGHT_BANDS),
    }


def revenue_columns(reader: ColumnReader = magnitude) -> dict[str, Column]:
    """Compute potential revenue and the revenue at risk given the guest's cancellation history.

    The cancellation rate and revenue at risk each have two column names because reports use both.
    """
    nights = total_nights(reader)
    revenue = reader("adr") * nights
    canceled = reader("previous_cancellations")
    previous_bookings = try_add(canceled, reader("previous_bookings_not_canceled"))
    rate = when(previous_bookings == 0, 0.0).otherwise(
        try_divide(canceled, previous_bookings)
    )
    revenue_at_risk = revenue * rate
    return {
        "total_nights": nights,
        "potential_revenue": revenue,
        "total_previous_bookings": previous_bookings,
        "historical_cancel_rate": rate,
        "revenue_at_risk": revenue_at_risk,
        "cancellation_history_rate": rate,
        "revenue_cancellation_exposure": revenue_at_risk,
    }
