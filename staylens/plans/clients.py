"""Client-level jobs, keyed by trimmed, lowercased email. An empty email identifies no client."""

from pyspark.sql import DataFrame, SparkSession

from staylens.models.clients import ClientHistory
from staylens.operators import clients
from staylens.operators.dedup import drop_redeliveries
from staylens.sources.store import Store
from staylens.sources.tables import Tables


def client_review_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's mean rating, share of bad ratings (0 to 2) and review segment."""
    totals = clients.client_totals(Tables(spark, data_dir).bookings)
    return clients.compute_client_ratings(totals).select(
        "client_email",
        "rated_count",
        "bad_count",
        "avg_rating",
        "bad_rate",
        "client_segment",
    )


def top_bad_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by share of bad ratings, with no minimum rating count."""
    return clients.worst_clients(client_review_segments(spark, data_dir))


def attach_client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming bookings with historical client segment, bad rate, top-ten flag and score."""
    tables = Tables(spark, data_dir)
    history = ClientHistory.fit(tables.bookings)
    return history.attach(drop_redeliveries(tables.incoming)).select(
        "row_id",
        "client_email",
        "client_segment",
        "client_bad_rate",
        "is_top_bad_client",
        "bad_client_score",
    )


def client_history_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the client history lookup table used for scoring and save it as ``clients``."""
    tables = Tables(spark, data_dir)
    store = Store.open(spark, work_dir).child("clients")
    ClientHistory.fit(tables.bookings, tables.rules).save(store)
    return ClientHistory.load(store).table.drop("client_segment")


def lookup_client_bad_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scoring request to its client's current bad rate, based on incoming bookings."""
    tables = Tables(spark, data_dir)
    requests = tables.read("score_requests").select("request_id", "client_email")
    return clients.with_current_bad_rate(
        drop_redeliveries(requests, "request_id"),
        drop_redeliveries(tables.incoming),
        "request_id",
    )
