"""DuckDB reference queries for the ``cleaning`` jobs."""

from staylens.plans import shared_sql as sql

_LABEL_COLUMNS = (
    "client_email hotel arrival_date_month meal country market_segment distribution_channel "
    "deposit_type customer_type reservation_status agent company promo_code comments"
).split()
_COUNT_COLUMNS = (
    "lead_time adults children previous_cancellations days_in_waiting_list".split()
)
_RULE_COLUMNS = ["arrival_date_month", "is_canceled", "country", *sql.CODED_FIELDS]

DROP_REPEATED_ROWS = """
SELECT row_id, booking_id, client_email, source_db, copies
FROM (SELECT * EXCLUDE (row_id), min(row_id) AS row_id, count(*) AS copies
      FROM bookings GROUP BY ALL)"""

DEDUP_BOOKINGS = f"""
SELECT row_id, booking_id, source_db, client_email, hotel, rating, comments,
    count(*) OVER (PARTITION BY {sql.STAY_KEY}) AS copies
FROM bookings QUALIFY row_number() OVER (PARTITION BY {sql.STAY_KEY} ORDER BY row_id) = 1"""

CLEAN_BOOKINGS = f"""
SELECT row_id, booking_id, {sql.expand_template(sql.label("@") + " AS @", _LABEL_COLUMNS)},
    {sql.CANCELED} AS is_canceled, {sql.expand_template("abs(@) AS @", _COUNT_COLUMNS)}, {sql.size("adr")} AS adr,
    {sql.RATING} AS rating
FROM bookings"""

VALIDATE_RATINGS = f"""
SELECT source_db, rating,
    CASE WHEN rating IS NULL THEN 'missing' WHEN rating BETWEEN 0 AND 6 THEN 'valid'
         WHEN rating BETWEEN -6 AND -1 THEN 'sign_fixed' ELSE 'rejected' END AS verdict,
    {sql.RATING} AS clean_rating, count(*) AS row_count, min(row_id) AS first_row_id
FROM bookings GROUP BY source_db, rating"""

DROP_INCOMPLETE_ROWS = f"""
SELECT row_id, booking_id, {sql.normalize_text("client_email")} AS client_email, {sql.normalize_text("hotel")} AS hotel,
    abs(adr) AS adr, abs(rating) AS rating
FROM bookings
WHERE booking_id IS NOT NULL AND {sql.expand_template("isfinite(@::DOUBLE)", sql.NUMERIC_COLUMNS, " AND ")}
    AND {sql.expand_template(sql.normalize_text("@") + " NOT IN ('', 'none', 'nan')", sql.TEXT, " AND ")}"""

ENCODE_CATEGORIES = f"""
SELECT row_id, {sql.expand_template(sql.code("@") + " AS @_code", sql.CODED_FIELDS)} FROM bookings"""

REPAIR_CATEGORY_CODES = f"""
WITH encoded AS MATERIALIZED ({ENCODE_CATEGORIES}),
counts AS (
    SELECT *, count(*) AS row_count
    FROM {sql.union("SELECT '@' AS field_name, @_code AS code_before FROM encoded", sql.CODED_FIELDS)}
    GROUP BY ALL),
ranges AS (
    SELECT field_name, min(category_code) AS low, max(category_code) AS high
    FROM category_rules GROUP BY ALL),
repaired AS (
    SELECT *, least(greatest(code_before, low), high) AS code_after
    FROM counts LEFT JOIN ranges USING (field_name))
SELECT field_name, code_before, code_after,
    coalesce((SELECT min(clean_label) FROM category_rules r
              WHERE r.field_name = repaired.field_name AND category_code = code_after), 'Unknown')
        AS label_after,
    row_count, 100 * row_count / (SELECT count(*) FROM bookings) AS share_pct
FROM repaired"""

_LABELS = f"""
SELECT '@' AS field_name, coalesce({sql.label("@")}, 'missing') AS field_value FROM bookings"""

LEARN_LABEL_CODES = f"""
SELECT field_name, field_value,
    (row_number() OVER (PARTITION BY field_name ORDER BY field_value) - 1)::INT AS learned_code,
    count(*) AS row_count
FROM {sql.union(_LABELS, sql.CODED_FIELDS)} GROUP BY field_name, field_value"""

_SPELLINGS = f"SELECT old, row_id, '@' AS field_name, {sql.normalize_text('@')} AS spelling FROM stacked"

UNMAPPED_CATEGORY_VALUES = f"""
WITH stacked AS (
    SELECT true AS old, * FROM bookings UNION ALL BY NAME
    SELECT false AS old, * FROM incoming_bookings)
SELECT field_name, spelling, count(*) FILTER (old) AS history_rows,
    count(DISTINCT row_id) FILTER (NOT old) AS incoming_rows, history_rows = 0 AS is_new
FROM {sql.union(_SPELLINGS, _RULE_COLUMNS)} ANTI JOIN category_rules USING (field_name, spelling)
WHERE spelling IS NOT NULL GROUP BY field_name, spelling"""
