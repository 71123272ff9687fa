"""Derived business columns for bookings: display labels, groups, bands and revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    try_divide,
)

from staylens.functions import stays
from staylens.functions.core import typed_literal
from staylens.functions.numbers import magnitude, total
from staylens.functions.text import caption, is_plain_decimal
from staylens.operators.columns import unpivot_fields, require_columns
from staylens.schema import ATTRIBUTES, CATEGORIES, CODED_FIELDS
from staylens.sources.rules import MISSING, CategoryRules
from staylens.sources.store import stage

# Strings treated as missing values in a form field.
FORM_BLANKS = ("", "nan", "none", "null")
REVENUE_SEGMENTS = ("hotel", "market_segment", "distribution_channel", "deposit_type")


def display_columns(
    rules: CategoryRules, fields: tuple = CODED_FIELDS
) -> dict[str, Column]:
    """Return a display label expression for each coded field."""
    return {field: rules.display(field) for field in fields}


def group_columns(
    rules: CategoryRules, reader: stays.ColumnReader = magnitude
) -> dict[str, Column]:
    """Return expressions for season, region of origin, and party size and type."""
    return {
        "season_group": rules.group("arrival_date_month"),
        "country_group": rules.group("country"),
        **stays.party_columns(reader),
    }


def derived_columns(
    rules: CategoryRules, is_imputed: bool = False
) -> dict[str, Column]:
    """Return revenue, group and band expressions. Imputed rows are read as is, keeping signs."""
    reader = col if is_imputed else magnitude
    return (
        stays.revenue_columns(reader)
        | group_columns(rules, reader)
        | stays.band_columns(reader)
    )


def category_columns(rules: CategoryRules) -> dict[str, Column]:
    """Return the twelve category expressions for a raw booking, in order of importance."""
    columns = (
        display_columns(rules, ATTRIBUTES) | group_columns(rules) | stays.band_columns()
    )
    return {name: columns[name] for name in CATEGORIES}


def category_values(rules: CategoryRules) -> dict[str, list[str]]:
    """Return all possible values of each of the twelve categories, independent of the data."""
    return {
        **{field: rules.display_values(field) for field in ATTRIBUTES},
        "season_group": rules.group_values("arrival_date_month"),
        "country_group": rules.group_values("country"),
        "adr_group": [*stays.ADR_BANDS, stays.UNKNOWN],
        "previous_cancellations_group": [*stays.CANCELLATION_BANDS, stays.UNKNOWN],
        "days_in_waiting_list_group": [*stays.WAITING_BANDS, stays.UNKNOWN],
        "guest_group": [*stays.GUEST_GROUPS, stays.UNKNOWN],
    }


def with_revenue(bookings: DataFrame) -> DataFrame:
    """Add nights, potential revenue and the revenue at risk."""
    require_columns(bookings, stays.REVENUE_COLUMNS, "bookings")
    return bookings.withColumns(stays.revenue_columns())


def compute_revenue_leakage(bookings: DataFrame, rules: CategoryRules) -> DataFrame:
    """Aggregate revenue at risk and revenue lost to cancellations and no-shows by sales segment."""
    status = col("reservation_status")
    return (
        with_revenue(bookings)
        .withColumns(display_columns(rules, (*REVENUE_SEGMENTS, "reservation_status")))
        .groupBy(*REVENUE_SEGMENTS)
        .agg(
            count("*").alias("stays"),
            count_if(status == "canceled").alias("canceled"),
            count_if(status == "no-show").alias("no_show"),
            total("potential_revenue").alias("potential_revenue"),
            total("revenue_at_risk").alias("revenue_at_risk"),
            total("potential_revenue", status.isin("canceled", "no-show")).alias(
                "lost_revenue"
            ),
        )
        .withColumn("lost_share", try_divide("lost_revenue", "potential_revenue"))
    )


def build_form_options(bookings: DataFrame, rules: CategoryRules) -> DataFrame:
    """Build each form field's options from observed values, or rule labels if there are none."""
    fields = category_columns(rules) | {
        field: rules.label(field) for field in CODED_FIELDS
    }
    value = col("field_value")
    distinct_df = stage(unpivot_fields(bookings, fields).distinct())
    valid_df = distinct_df.filter(~value.isin(*FORM_BLANKS) & ~is_plain_decimal(value))
    labels = {
        (rule.field_name, rule.clean_label)
        for field in fields
        for rule in rules.of(field)
    }
    defaults = [
        {"field_name": field, "field_value": label}
        for field, label in labels
        if label not in (None, MISSING)
    ]
    fallback_df = (
        valid_df.agg(collect_set("field_name").alias("covered"))
        .select(
            "*",
            inline(typed_literal(defaults, f"array<{valid_df.schema.simpleString()}>")),
        )
        .filter("NOT array_contains(covered, field_name)")
        .selectExpr("field_name", "field_value", "true AS is_fallback")
    )
    return (
        valid_df.withColumn("is_fallback", lit(False))
        .unionByName(fallback_df)
        .select(
            "field_name",
            value.alias("option_value"),
            caption(value).alias("caption"),
            "is_fallback",
        )
    )
