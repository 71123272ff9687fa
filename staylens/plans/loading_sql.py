"""DuckDB SQL equivalents of the ``loading`` jobs."""

from staylens.plans.shared_sql import STAY_KEY

_GUEST_JOIN_CONDITION = (
    "b.source_db = p.source_db AND b.client_email IS NOT DISTINCT FROM p.client_email"
)
_MERGED = f"""(
    SELECT b.* EXCLUDE (source_db, client_email, country), profile_id, loyalty_tier,
        coalesce(b.source_db, p.source_db) AS source_db,
        coalesce(b.client_email, p.client_email) AS client_email,
        b.country AS country_x, p.country AS country_y
    FROM bookings b FULL JOIN guest_profiles p ON {_GUEST_JOIN_CONDITION})"""
_TRAINING_FILES = (
    "(FROM source_files WHERE folder = 'data' AND ends_with(file_name, '.db'))"
)

MERGE_GUEST_TABLES = f"""
SELECT row_id, profile_id, source_db, client_email, booking_id, country_x, country_y, loyalty_tier
FROM {_MERGED}"""

MERGE_FANOUT_AUDIT = f"""
SELECT source_db, sum(b)::BIGINT AS booking_rows, sum(p)::BIGINT AS profile_rows,
    sum(n)::BIGINT AS merged_rows, sum(if(p = 0, b, 0))::BIGINT AS unmatched_bookings,
    sum(if(b = 0, p, 0))::BIGINT AS unmatched_profiles,
    count(*) FILTER (b > 1 AND p > 1) AS many_to_many_keys, max(n) AS largest_key_rows
FROM (SELECT source_db, client_email, count(DISTINCT row_id) AS b,
          count(DISTINCT profile_id) AS p, count(*) AS n
      FROM {_MERGED} GROUP BY ALL)
GROUP BY source_db"""

LOAD_TRAINING_BOOKINGS = f"""
SELECT row_id, profile_id, source_db, client_email, booking_id, hotel, country_x, country_y,
    loyalty_tier, rating
FROM {_MERGED} WHERE source_db IN (SELECT file_name FROM {_TRAINING_FILES})
QUALIFY row_number() OVER (
    PARTITION BY {STAY_KEY} ORDER BY row_id NULLS LAST, profile_id NULLS LAST) = 1"""

LOAD_PREDICTION_FILES = f"""
SELECT row_id, booking_id, source_db, client_email, hotel, reservation_status, recorded_at,
    count(*) OVER (PARTITION BY {STAY_KEY}) AS copies
FROM incoming_bookings
WHERE source_db IN (
    SELECT file_name FROM source_files WHERE folder = 'prediction' AND ends_with(file_name, '.db'))
QUALIFY row_number() OVER (PARTITION BY {STAY_KEY} ORDER BY row_id) = 1"""

UNION_BOOKING_SOURCES = """
SELECT origin, source_db, row_id, booking_id, client_email, agent, company, promo_code, rating,
    recorded_at
FROM (SELECT 'history' AS origin, * FROM bookings
      UNION ALL BY NAME SELECT 'incoming' AS origin, * FROM incoming_bookings)"""

PICK_NEWEST_FILES = f"""
(SELECT 'training' AS used_for, file_path, modified_at, count(*) OVER () AS candidates,
     CASE WHEN run_id IS NULL THEN 'no_manifest'
          WHEN db_file IS DISTINCT FROM file_name THEN 'file_changed'
          WHEN db_timestamp IS DISTINCT FROM modified_at THEN 'time_changed'
          ELSE 'unchanged' END AS retrain_reason
 FROM {_TRAINING_FILES}
 LEFT JOIN (FROM training_runs ORDER BY trained_time DESC, run_id DESC LIMIT 1) ON true
 ORDER BY modified_at DESC, file_name LIMIT 1)
UNION ALL
(SELECT 'dashboard', file_path, modified_at, count(*) OVER (PARTITION BY folder), NULL
 FROM source_files WHERE folder IN ('prediction', 'data') AND ends_with(lower(file_name), '.db')
 ORDER BY folder DESC, modified_at DESC, file_name LIMIT 1)"""

DETECT_CHANGED_FILES = f"""
SELECT file_name, modified_at, run_id AS last_run_id, db_timestamp AS last_db_timestamp,
    CASE WHEN run_id IS NULL THEN 'new' WHEN db_timestamp = modified_at THEN 'unchanged'
         ELSE 'changed' END AS file_state
FROM {_TRAINING_FILES} LEFT JOIN training_runs ON db_file = file_name
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY trained_time DESC, run_id DESC) = 1"""

MERGE_RUN_METADATA = """
WITH runs AS (
    SELECT *, CASE WHEN json_type(try_cast(metadata_json AS JSON)) = 'OBJECT'
                   THEN try_cast(metadata_json AS JSON) END AS doc
    FROM training_runs WHERE db_file IS NOT NULL)
SELECT db_file, count(*) AS runs, count(*) - count(doc) AS bad_runs,
    last(run_id ORDER BY trained_time, run_id) AS last_run_id, max(trained_time) AS trained_time,
    last(CASE WHEN json_type(doc, '$.model') = 'VARCHAR' THEN doc ->> '$.model' END
        ORDER BY trained_time, run_id) FILTER (json_exists(doc, '$.model')) AS model_name,
    last(CASE WHEN json_type(doc, '$.rows') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(doc ->> '$.rows' AS BIGINT) END
        ORDER BY trained_time, run_id) FILTER (json_exists(doc, '$.rows')) AS row_count,
    last(CASE WHEN json_type(doc, '$.columns') = 'ARRAY'
                  AND list_has_all(['VARCHAR'], json_type(doc, '$.columns[*]'))
              THEN doc ->> '$.columns[*]' END
        ORDER BY trained_time, run_id) FILTER (json_exists(doc, '$.columns')) AS column_names
FROM runs GROUP BY db_file"""
