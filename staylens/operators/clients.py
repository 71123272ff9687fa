"""Rating and cancellation metrics per client.

All metrics derive from a few additive aggregates. Partial aggregation before the shuffle avoids
skew: a tour operator with a third of all bookings reduces to one row per task. Stored aggregates
can also be updated incrementally with new bookings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    try_divide,
)

from staylens.functions.numbers import total
from staylens.functions.ratings import (
    has_service_level,
    review_segment,
    risk_segment,
    valid_rating,
)
from staylens.functions.text import client_key
from staylens.operators.columns import named
from staylens.operators.joins import join_lookup
from staylens.operators.ranking import top_rows

NUM_WORST_CLIENTS = 10


def client_totals(bookings: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate row, valid rating and bad rating counts, rating sum and ``extra_aggs`` by client.

    Rows without a client are grouped under a null ``client_email``.
    """
    rating = valid_rating()
    return bookings.groupBy(client_key().alias("client_email")).agg(
        count("*").alias("history_count"),
        count(rating).alias("rated_count"),
        count_if(has_service_level(rating, "Bad")).alias("bad_count"),
        total(rating).alias("rating_sum"),
        *named(extra_aggs),
    )


def compute_client_ratings(totals_df: DataFrame) -> DataFrame:
    """Add mean rating, bad rate and review segment to ``client_totals``, dropping null clients."""
    avg_rating = try_divide("rating_sum", "rated_count")
    return totals_df.filter(isnotnull("client_email")).withColumns(
        {
            "avg_rating": avg_rating,
            "bad_rate": try_divide("bad_count", "rated_count"),
            "client_segment": review_segment(avg_rating),
        }
    )


def worst_clients(ratings_df: DataFrame, k: int = NUM_WORST_CLIENTS) -> DataFrame:
    """Return the top ``k`` clients by bad rate, breaking ties by highest rating count."""
    order_by = [desc_nulls_last("bad_rate"), desc("rated_count"), "client_email"]
    return top_rows(ratings_df, order_by, k, "client_rank").select(
        "client_rank", "client_email", "rated_count", "bad_count", "bad_rate"
    )


def with_current_bad_rate(
    df: DataFrame, bookings: DataFrame, row_key: str
) -> DataFrame:
    """Enrich each row with its client's bad rate and risk segment, computed from ``bookings``."""
    rates_df = compute_client_ratings(client_totals(bookings)).selectExpr(
        "client_email", "rated_count", "bad_rate AS client_bad_rate"
    )
    return (
        join_lookup(
            df.withColumn("client_email", client_key()),
            rates_df,
            "client_email",
            row_key,
        )
        .fillna(0, ["rated_count", "client_bad_rate"])
        .withColumn("risk_segment", risk_segment("client_bad_rate"))
    )
