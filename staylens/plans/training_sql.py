"""DuckDB reference queries for the ``training`` jobs that do not fit a model."""

from staylens.plans import shared_sql as sql


def _feature_value_pairs(table: str) -> str:
    return f"""(
    UNPIVOT (FROM {sql.display_rows(table)}
             JOIN {sql.client_features(table, "bookings")} USING (row_id))
    ON {", ".join(sql.CATEGORIES)}, reservation_status, total_nights_group, client_segment
    INTO NAME field VALUE value)"""


BALANCED_CLASS_WEIGHTS = f"""
SELECT target_name, class_name, count(*) AS row_count,
    sum(count(*)) OVER target / (count(*) OVER target * count(*)) AS class_weight
FROM (SELECT 'rating' AS target_name, {sql.RATING}::VARCHAR AS class_name
      FROM bookings WHERE class_name IS NOT NULL
      UNION ALL
      SELECT 'status', {sql.normalize_text("reservation_status")} AS status
      FROM bookings WHERE status IN ('canceled', 'check-out', 'no-show'))
GROUP BY target_name, class_name WINDOW target AS (PARTITION BY target_name)"""

ASSEMBLE_MODEL_INPUTS = f"""
WITH incoming AS MATERIALIZED {sql.INCOMING},
slots AS MATERIALIZED (
    SELECT field, value, (row_number() OVER (ORDER BY field, value) - 1)::INT AS slot
    FROM {_feature_value_pairs("bookings")} GROUP BY field, value),
active AS (
    SELECT row_id, list(slot ORDER BY slot) AS slots
    FROM {_feature_value_pairs("incoming")} JOIN slots USING (field, value) GROUP BY row_id)
SELECT row_id, (SELECT count(*) FROM slots)::INT AS slot_count,
    coalesce(active.slots, []) AS active_slots,
    [is_top_bad_client, client_bad_rate, bad_client_score, coalesce(canceled, 0),
     coalesce(revenue_cancellation_exposure, 0), coalesce(revenue_at_risk, 0)] AS numeric_inputs
FROM (SELECT row_id, {sql.CANCELED} AS canceled FROM incoming) LEFT JOIN active USING (row_id)
JOIN {sql.client_features("incoming", "bookings")} USING (row_id)
JOIN {sql.revenue("incoming")} USING (row_id)"""
