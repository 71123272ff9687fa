"""DuckDB reference queries for the ``clients`` jobs."""

from staylens.plans import shared_sql as sql

CLIENT_REVIEW_SEGMENTS = f"""
SELECT client_email, rated_count, bad_count, avg_rating, bad_rate, client_segment
FROM {sql.clients("bookings")}"""

TOP_BAD_CLIENTS = f"""
SELECT client_rank, client_email, rated_count, bad_count, bad_rate
FROM {sql.clients("bookings")} WHERE client_rank <= 10"""

ATTACH_CLIENT_FEATURES = (
    f"SELECT * FROM {sql.client_features(sql.INCOMING, 'bookings')}"
)

CLIENT_HISTORY_INDEX = f"""
SELECT client_email, history_count, avg_rating, client_bad_rate, is_top_bad_client, cancel_rate
FROM {sql.clients("bookings")}"""

LOOKUP_CLIENT_BAD_RATE = f"""
SELECT request_id, client_email, coalesce(rated_count, 0) AS rated_count,
    coalesce(client_bad_rate, 0) AS client_bad_rate, {sql.RISK_SEGMENT} AS risk_segment
FROM (SELECT request_id, {sql.CLIENT} AS client_email FROM {sql.REQUESTS})
LEFT JOIN {sql.clients(sql.INCOMING)} USING (client_email)"""
