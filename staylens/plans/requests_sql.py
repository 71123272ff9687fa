"""DuckDB SQL equivalents of the ``requests`` jobs."""

from staylens.plans import shared_sql as sql
from staylens.plans.evaluation_sql import RISK_SCORE, SCORED

_DECIMAL_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_VALUE_OR_UNKNOWN = f"""CASE WHEN coalesce({sql.normalize_text("@")}, '') IN ('', 'nan', 'none', 'null') THEN 'unknown'
    ELSE {sql.trim("@")} END"""

LIST_FORM_OPTIONS = rf"""
WITH used AS MATERIALIZED (
    SELECT DISTINCT field_name, option_value
    FROM (UNPIVOT (
              FROM (SELECT row_id, {sql.expand_template(sql.label("@") + " AS @", sql.CODED_FIELDS)} FROM bookings)
              JOIN {sql.booking_groups("bookings")} USING (row_id)
              JOIN {sql.bands("bookings")} USING (row_id))
          ON {", ".join(sql.CATEGORIES)}, reservation_status
          INTO NAME field_name VALUE option_value)
    WHERE option_value NOT IN ('', 'nan', 'none', 'null')
        AND NOT regexp_full_match(option_value, {_DECIMAL_PATTERN})),
options AS (
    SELECT *, false AS is_fallback FROM used
    UNION
    SELECT field_name, clean_label, true FROM category_rules ANTI JOIN used USING (field_name)
    WHERE field_name IN ({sql.expand_template("'@'", sql.CODED_FIELDS)}) AND clean_label != 'missing')
SELECT field_name, option_value,
    array_to_string([
        if(i > 1 AND regexp_matches(text[i - 1], '\pL'), lower(text[i]), upper(text[i]))
        FOR i IN range(1, length(text) + 1)], '') AS caption,
    is_fallback
FROM (SELECT *, replace(option_value, '_', ' ') AS text FROM options)"""

PREPARE_SCORE_REQUESTS = f"""
SELECT request_id, coalesce({sql.CLIENT}, '') AS client_email,
    {sql.expand_template(_VALUE_OR_UNKNOWN + " AS @", sql.CATEGORIES)}, status AS reservation_status,
    CASE WHEN status = 'canceled' THEN 1 WHEN status IN ('check-out', 'no-show') THEN 0
         WHEN regexp_full_match(flag, {_DECIMAL_PATTERN}) THEN least(greatest(flag::DOUBLE, 0), 1)
         ELSE 0 END AS is_canceled,
    coalesce(comments, '') AS comments
FROM (SELECT *, {sql.trim("is_canceled")} AS flag,
          {sql.lower(sql.expand_template(_VALUE_OR_UNKNOWN, ["reservation_status"]))} AS spelled,
          CASE WHEN spelled = 'cancelled' THEN 'canceled'
               WHEN spelled IN ('checkout', 'check out') THEN 'check-out'
               WHEN spelled IN ('noshow', 'no show') THEN 'no-show' ELSE spelled END AS status
      FROM {sql.REQUESTS})"""

REQUEST_CLIENT_RISK = f"""
WITH typical AS (
    SELECT coalesce(median(client_bad_rate), 0) AS rate
    FROM {sql.client_features("bookings", "bookings")}),
claims AS (
    SELECT request_id, {sql.CLIENT} AS client_email,
        least(greatest(coalesce(is_top_bad_client, 0), 0), 1) AS flag,
        least(greatest(if(isfinite(client_bad_rate), client_bad_rate, typical.rate), 0), 1) AS rate
    FROM {sql.REQUESTS}, typical),
weighed AS (
    SELECT request_id, history_count, avg_rating, cancel_rate,
        greatest(client_bad_rate, is_top_bad_client) AS h,
        if(h >= 0.8, greatest(rate, h), rate) AS final_rate, if(h = 1, 1, flag) AS final_flag
    FROM claims LEFT JOIN {sql.clients("bookings")} USING (client_email))
SELECT request_id, history_count IS NOT NULL AS email_known,
    coalesce(history_count, 0) AS history_count, avg_rating, cancel_rate,
    final_rate AS client_bad_rate, final_flag AS is_top_bad_client,
    0.7 * final_flag + 0.3 * final_rate AS bad_client_score,
    CASE WHEN final_flag = 1 THEN 3 WHEN final_rate >= 0.8 THEN 4 WHEN final_rate >= 0.6 THEN 5
         ELSE 6 END AS max_rating
FROM weighed"""

REQUEST_RISK_SCORES = f"""
SELECT score_id, request_id, ml_rating, least(ml_rating, max_rating) AS predicted_rating,
    ['Severe dissatisfaction', 'Poor', 'Needs Improvement', 'Average', 'Positive', 'Very Good',
     'Excellent'][predicted_rating + 1] AS rating_level,
    sla_risk, {RISK_SCORE} AS risk_score
FROM {SCORED} JOIN ({REQUEST_CLIENT_RISK}) USING (request_id)"""

REQUEST_STATUS_PROBABILITIES = f"""
SELECT score_id, request_id, basis, round(100 * chances[1], 1) AS prob_canceled,
    round(100 * chances[2], 1) AS prob_check_out, round(100 * chances[3], 1) AS prob_no_show
FROM (SELECT score_id, request_id,
          CASE WHEN is_canceled = 1 THEN [1, 0, 0]
               WHEN reservation_status = 'check-out' THEN [0, 1, 0]
               WHEN reservation_status = 'no-show' THEN [0, 0, 1] END AS declared,
          CASE WHEN declared IS NOT NULL THEN 'declared'
               WHEN {sql.is_valid_vector("status_scores", 3)} THEN 'model' ELSE 'none' END AS basis,
          CASE basis WHEN 'model' THEN {sql.softmax("status_scores")}
               WHEN 'declared' THEN declared ELSE [0, 0, 0] END AS chances
      FROM model_scores JOIN ({PREPARE_SCORE_REQUESTS}) USING (request_id))"""

# Filtering field by field is equivalent to keeping the lexicographically greatest match flags.
_FEEDBACK_CTES = f"""
requests AS MATERIALIZED (
    FROM ({PREPARE_SCORE_REQUESTS})
    JOIN (SELECT request_id, example_rating FROM {sql.REQUESTS}) USING (request_id)),
compared AS MATERIALIZED (
    SELECT request_id, comment_text, quotable,
        agreements = max(agreements) OVER (PARTITION BY request_id) AS kept
    FROM (SELECT request_id, comment_text, quotable,
              concat({sql.expand_template("(r.@ = b.@ AND r.@ != 'unknown')::INT", sql.CATEGORIES)})
                  AS agreements
          FROM requests r JOIN {sql.display_rows("bookings")} b ON b.rating = example_rating)),
sizes AS (
    SELECT request_id, example_rating, count(*) FILTER (kept) AS matched_rows,
        count(*) FILTER (kept AND quotable) = 0 AS used_fallback
    FROM requests LEFT JOIN compared USING (request_id) GROUP BY ALL),
lists AS (
    SELECT request_id, list(comment_text ORDER BY n DESC, comment_text)[:20] AS texts
    FROM (SELECT request_id, comment_text, count(*) AS n FROM compared JOIN sizes USING (request_id)
          WHERE quotable AND (kept OR used_fallback) GROUP BY ALL)
    GROUP BY request_id),
feedback AS MATERIALIZED (
    SELECT sizes.*, coalesce(texts, []) AS similar_comments
    FROM sizes LEFT JOIN lists USING (request_id))"""

_DOCUMENTS = (
    "(SELECT request_id, unnest(similar_comments) AS comment_text FROM feedback)"
)
_SUMMARY_CTES = f"""{_FEEDBACK_CTES},
summaries AS (
    SELECT feedback.*, coalesce(found, []) AS phrases,
        ['Severe dissatisfaction was associated with issues such as',
         'Poor experiences were associated with issues such as',
         'Customers reported service issues involving',
         'Mixed experiences were observed, with recurring themes such as',
         'Feedback was generally positive, with mentions of',
         'Customers frequently highlighted very good experiences such as',
         'Customers frequently highlighted excellent experiences such as'][example_rating + 1]
        || ' ' || array_to_string(found, '; ') || '.' AS summary
    FROM feedback
    LEFT JOIN (SELECT request_id, list(phrase ORDER BY phrase_rank) AS found
               FROM {sql.key_phrases(_DOCUMENTS, "request_id")} GROUP BY ALL) USING (request_id))"""

SIMILAR_FEEDBACK = f"""
WITH {_FEEDBACK_CTES}
SELECT request_id, matched_rows, used_fallback, similar_comments FROM feedback"""

REQUEST_PHRASE_SUMMARY = (
    f"WITH {_SUMMARY_CTES} SELECT request_id, phrases, summary FROM summaries"
)

REQUEST_NARRATIVES = f"""
WITH {_SUMMARY_CTES}
SELECT request_id, least(len(similar_comments), 5)::INT AS example_count,
    concat_ws(chr(10) || chr(10),
        CASE example_rating WHEN 6 THEN 'Excellent service.' WHEN 5 THEN 'Very good service.'
             WHEN 4 THEN 'Positive service.' WHEN 3 THEN 'Average service.'
             WHEN 2 THEN 'Service quality issue.' WHEN 1 THEN 'Poor service experience.'
             ELSE 'Severe dissatisfaction.' END,
        summary,
        if(example_count = 0, 'No historical patterns found; using operational signals.',
           'Examples of similar feedback:' || array_to_string(
               [chr(10) || i || '. ' || similar_comments[i] FOR i IN range(1, 6)], '')))
        AS narrative
FROM summaries"""
