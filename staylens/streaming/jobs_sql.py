"""DuckDB reference queries for the streaming jobs' output tables after all input is processed."""

from staylens.plans import shared_sql as sql
from staylens.plans.clusters_sql import cluster_ctes

_ALL_BOOKINGS = f"""(
    SELECT 'history' AS origin, * FROM bookings
    UNION ALL BY NAME SELECT 'incoming' AS origin, * FROM {sql.INCOMING})"""

STREAM_APPEND_NEW_BOOKINGS = f"""
SELECT origin, row_id, booking_id, source_db, client_email, hotel, rating
FROM {_ALL_BOOKINGS} QUALIFY row_number() OVER (PARTITION BY {sql.STAY_KEY} ORDER BY origin, row_id) = 1"""

STREAM_DAILY_SERVICE_KPIS = f"""
SELECT recorded_day, hotel, count(*) AS total, {sql.SERVICE_LEVEL_COUNTS}, avg(rating) AS avg_rating,
    coalesce(sum(revenue_at_risk), 0) AS revenue_at_risk
FROM (SELECT row_id, make_timestamp(epoch_us(recorded_at))::DATE AS recorded_day,
          {sql.shown("hotel")} AS hotel, {sql.RATING} AS rating
      FROM {sql.INCOMING})
JOIN {sql.revenue(sql.INCOMING)} USING (row_id) GROUP BY recorded_day, hotel"""

STREAM_CLIENT_HISTORY = f"""
SELECT client_email, history_count, coalesce(arrived, 0) AS incoming_count, rated_count,
    avg_rating, client_bad_rate, {sql.RISK_SEGMENT} AS risk_segment
FROM {sql.clients(_ALL_BOOKINGS)}
LEFT JOIN (SELECT {sql.CLIENT} AS client_email, count(*) AS arrived
           FROM {sql.INCOMING} GROUP BY ALL) USING (client_email)"""

STREAM_CLUSTER_CACHE = f"""
WITH {cluster_ctes("bookings")}
SELECT comment_clean, cluster_id, 'fitted' AS origin FROM members
UNION ALL
SELECT comment_clean, coalesce(cluster_id, -1), 'assigned'
FROM (SELECT DISTINCT {sql.CLEAN_COMMENT} AS comment_clean FROM incoming_bookings)
ANTI JOIN members USING (comment_clean) LEFT JOIN assigned USING (comment_clean)
WHERE comment_clean != ''"""
