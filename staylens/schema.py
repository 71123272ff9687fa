"""Schema and column groups of the bookings table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

SEED = 42

RATINGS = (0, 1, 2, 3, 4, 5, 6)
STATUSES = ("canceled", "check-out", "no-show")
STATUS_PROBABILITY_COLUMNS = ("prob_canceled", "prob_check_out", "prob_no_show")

BOOKING_TYPES = {
    "row_id": "bigint",
    "booking_id": "bigint",
    "client_email": "string",
    "hotel": "string",
    "is_canceled": "string",
    "lead_time": "bigint",
    "arrival_date_year": "bigint",
    "arrival_date_month": "string",
    "arrival_date_week_number": "bigint",
    "arrival_date_day_of_month": "bigint",
    "stays_in_weekend_nights": "bigint",
    "stays_in_week_nights": "bigint",
    "adults": "bigint",
    "children": "bigint",
    "babies": "bigint",
    "meal": "string",
    "country": "string",
    "market_segment": "string",
    "distribution_channel": "string",
    "is_repeated_guest": "bigint",
    "previous_cancellations": "bigint",
    "previous_bookings_not_canceled": "bigint",
    "booking_changes": "bigint",
    "deposit_type": "string",
    "agent": "string",
    "company": "string",
    "days_in_waiting_list": "bigint",
    "customer_type": "string",
    "adr": "double",
    "required_car_parking_spaces": "bigint",
    "total_of_special_requests": "bigint",
    "reservation_status": "string",
    "promo_code": "string",
    "rating": "int",
    "comments": "string",
    "source_db": "string",
}

# Columns that identify a row's source. They are never cleaned, profiled or imputed.
PROVENANCE_COLUMNS = ("row_id", "booking_id", "source_db", "origin", "split_name")

MEASURES = tuple(
    name
    for name, data_type in BOOKING_TYPES.items()
    if data_type != "string" and name not in (*PROVENANCE_COLUMNS, "rating")
)

# Deduplication key: rows with the same raw values in these columns represent the same stay.
STAY_KEY = (
    "client_email",
    "hotel",
    "is_canceled",
    "lead_time",
    "arrival_date_year",
    "arrival_date_month",
    "arrival_date_week_number",
    "arrival_date_day_of_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adults",
    "children",
    "babies",
    "meal",
)

ATTRIBUTES = (
    "hotel",
    "meal",
    "market_segment",
    "distribution_channel",
    "deposit_type",
    "customer_type",
)
CODED_FIELDS = (*ATTRIBUTES, "reservation_status")

# Dashboard dimensions and scoring form inputs, most important first.
CATEGORIES = (
    *ATTRIBUTES,
    "season_group",
    "country_group",
    "adr_group",
    "previous_cancellations_group",
    "days_in_waiting_list_group",
    "guest_group",
)

REQUEST_TYPES = {
    "model_choice": "string",
    "client_email": "string",
    **dict.fromkeys(CATEGORIES, "string"),
    "reservation_status": "string",
    "is_canceled": "string",
    "is_top_bad_client": "int",
    "client_bad_rate": "double",
    "example_rating": "int",
    "comments": "string",
}


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, excluding provenance columns."""
    return _data_columns(df, StringType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding provenance columns."""
    return _data_columns(df, NumericType)


def _data_columns(df: DataFrame, data_type: type) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type)
        and field.name not in PROVENANCE_COLUMNS
    ]
