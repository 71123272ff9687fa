"""Clean raw booking values and audit those that cannot be corrected."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
)

from staylens.functions.core import first_match, quoted, translate
from staylens.functions.numbers import magnitude
from staylens.functions.ratings import valid_rating
from staylens.functions.text import normalise_text
from staylens.operators.columns import unpivot_fields, stack
from staylens.schema import (
    BOOKING_TYPES,
    CODED_FIELDS,
    MEASURES,
    numeric_columns,
    text_columns,
)
from staylens.sources.rules import CategoryRules

# Strings that source exports use to represent missing values.
NULL_PLACEHOLDERS = ("", "none", "nan")
FIELDS_WITH_RULES = ("arrival_date_month", "is_canceled", "country", *CODED_FIELDS)


def normalise(df: DataFrame) -> DataFrame:
    """Normalise all text and make all numbers absolute and finite, without correcting spellings."""
    text_exprs = {name: normalise_text(name) for name in text_columns(df)}
    numeric_exprs = {name: magnitude(name) for name in numeric_columns(df)}
    return df.withColumns(text_exprs | numeric_exprs)


def normalise_for_profiling(df: DataFrame) -> DataFrame:
    """Cast numbers to double before ``normalise`` to avoid abs overflow on the minimum integer."""
    cast_exprs = {
        name: col(quoted(name)).cast("double") for name in numeric_columns(df)
    }
    return normalise(df.withColumns(cast_exprs))


def clean(bookings: DataFrame, rules: CategoryRules) -> DataFrame:
    """Clean text columns, make measures absolute and finite, and validate the rating.

    Columns outside the raw booking schema pass through unchanged. Cleaning is idempotent
    as long as the rules also cover their own output labels.
    """
    measure_exprs = {
        name: magnitude(name) for name in numeric_columns(bookings) if name in MEASURES
    }
    rating_exprs = {"rating": valid_rating()} if "rating" in bookings.columns else {}
    return clean_text(bookings, rules).withColumns(measure_exprs | rating_exprs)


def clean_text(bookings: DataFrame, rules: CategoryRules) -> DataFrame:
    """Normalise text, map spellings to canonical labels and parse the cancellation flag."""
    text_exprs = {
        name: rules.label(name)
        for name in text_columns(bookings)
        if name in BOOKING_TYPES
    }
    flag_exprs = (
        {"is_canceled": rules.cancel_flag()}
        if "is_canceled" in bookings.columns
        else {}
    )
    return bookings.withColumns(text_exprs | flag_exprs)


def is_complete(df: DataFrame) -> Column:
    """Return a predicate for raw rows with no nulls, non-finite numbers or null placeholders."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    predicate = expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in df.columns))
    for name in float_cols:
        predicate &= isnotnull(magnitude(name))
    if string_cols:
        normalised_values = array(*[normalise_text(name) for name in string_cols])
        predicate &= ~arrays_overlap(normalised_values, lit(list(NULL_PLACEHOLDERS)))
    return predicate


def audit_ratings(bookings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count rows per raw rating and classify it as missing, valid, sign_fixed or rejected."""
    rating = col("rating")
    clean_rating = valid_rating()
    verdict = first_match(
        [
            (rating.isNull(), "missing"),
            (clean_rating.isNull(), "rejected"),
            (rating < 0, "sign_fixed"),
        ],
        "valid",
    )
    return bookings.groupBy(*per, "rating").agg(
        verdict.alias("verdict"),
        clean_rating.alias("clean_rating"),
        count("*").alias("row_count"),
        F.min("row_id").alias("first_row_id"),
    )


def find_unmapped_spellings(
    history: DataFrame, incoming: DataFrame, rules: CategoryRules
) -> DataFrame:
    """Return normalised spellings that match no rule, with their row counts in each table."""
    spellings = unpivot_fields(
        stack(history=history, incoming=incoming),
        {field: normalise_text(field) for field in FIELDS_WITH_RULES},
        (col("origin") == "history").alias("in_history"),
    )
    known_spellings = {
        field: [rule.spelling for rule in rules.of(field)]
        for field in FIELDS_WITH_RULES
    }
    is_mapped = array_contains(
        translate("field_name", known_spellings, "array<string>"), col("field_value")
    )
    return (
        spellings.filter(~is_mapped)
        .groupBy("field_name", col("field_value").alias("spelling"))
        .agg(
            count_if("in_history").alias("history_rows"),
            count_if(~col("in_history")).alias("incoming_rows"),
        )
        .withColumn("is_new", col("history_rows") == 0)
    )
