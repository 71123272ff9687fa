"""DuckDB reference queries for the ``features`` jobs."""

from staylens.plans import shared_sql as sql
from staylens.plans.clusters_sql import cluster_ctes

BOOKING_GROUPS = f"SELECT * FROM {sql.booking_groups('bookings')}"

BOOKING_BANDS = f"SELECT * FROM {sql.bands('bookings')}"

REVENUE_EXPOSURE = f"SELECT * FROM {sql.revenue('bookings')}"

REVENUE_RISK_BY_SEGMENT = f"""
WITH distinct_stays AS MATERIALIZED {sql.deduplicate_stays("bookings")}
SELECT *, lost_revenue / nullif(potential_revenue, 0) AS lost_share
FROM (SELECT hotel, market_segment, distribution_channel, deposit_type, count(*) AS stays,
          count(*) FILTER (reservation_status = 'canceled') AS canceled,
          count(*) FILTER (reservation_status = 'no-show') AS no_show,
          coalesce(sum(potential_revenue), 0) AS potential_revenue,
          coalesce(sum(revenue_at_risk), 0) AS revenue_at_risk,
          coalesce(sum(potential_revenue) FILTER (reservation_status IN ('canceled', 'no-show')), 0)
              AS lost_revenue
      FROM {sql.display_rows("distinct_stays")} JOIN {sql.revenue("distinct_stays")} USING (row_id)
      GROUP BY ALL)"""

_FEATURES = f"""
SELECT '@' AS origin, row_id, season_group, country_group, total_guests, guest_group, adr_group,
    previous_cancellations_group, days_in_waiting_list_group, total_nights_group,
    potential_revenue, revenue_at_risk, client_segment, client_bad_rate, is_top_bad_client,
    business_categories, coalesce(cluster_id, -1) AS cluster_id
FROM (SELECT row_id, {sql.CLEAN_COMMENT} AS comment_clean FROM @)
LEFT JOIN assigned USING (comment_clean)
JOIN {sql.booking_groups("@")} USING (row_id) JOIN {sql.bands("@")} USING (row_id)
JOIN {sql.revenue("@")} USING (row_id) JOIN {sql.tags("@")} USING (row_id)
JOIN {sql.client_features("@", "history")} USING (row_id)"""

BUILD_FEATURE_TABLE = f"""
WITH history AS MATERIALIZED {sql.deduplicate_stays("bookings")},
incoming AS MATERIALIZED {sql.deduplicate_stays("incoming_bookings")}, {cluster_ctes("history")}
SELECT * FROM {sql.union(_FEATURES, ["history", "incoming"])}"""
