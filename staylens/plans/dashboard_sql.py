"""DuckDB reference queries for the ``dashboard`` jobs."""

from staylens.plans import shared_sql as sql

_DISPLAY_ROWS = sql.display_rows("bookings")
_BY_HOTEL_FILTER = (
    f"(SELECT *, unnest(['All', hotel]) AS hotel_filter FROM {_DISPLAY_ROWS})"
)
_SHOWN_WITH_ALL_FILTER = (
    "shown FULL JOIN (SELECT 'All' AS hotel_filter) USING (hotel_filter)"
)

DASHBOARD_LABELS = f"""
SELECT row_id, {", ".join(sql.CODED_FIELDS)},
    CASE WHEN rating <= 2 THEN 'Bad' WHEN rating = 3 THEN 'Neutral' WHEN rating >= 4 THEN 'Good'
         ELSE 'Unknown' END AS service_label
FROM {_DISPLAY_ROWS}"""

DASHBOARD_KPIS = f"""
WITH shown AS MATERIALIZED {_BY_HOTEL_FILTER}
SELECT service_filter, hotel_filter, count(row_id) FILTER (passes) AS total,
    if(total = 0, 0, avg(rating)) AS avg_rating, {sql.SERVICE_LEVEL_COUNTS}
FROM (SELECT service_filter, hotel_filter, row_id, {sql.SERVICE_FILTER_CONDITION} AS passes,
          if(passes, rating, NULL) AS rating
      FROM {_SHOWN_WITH_ALL_FILTER}, {sql.SERVICE_FILTERS})
GROUP BY service_filter, hotel_filter"""

TARGET_DISTRIBUTIONS = f"""
WITH shown AS MATERIALIZED {_BY_HOTEL_FILTER}
SELECT *, 100 * row_count / nullif(sum(row_count) OVER (PARTITION BY hotel_filter, target_name), 0)
    AS share_pct
FROM (SELECT hotel_filter, 'rating' AS target_name, mark::VARCHAR AS target_value,
          count(*) FILTER (rating = mark) AS row_count
      FROM {_SHOWN_WITH_ALL_FILTER}, range(7) scale(mark) GROUP BY ALL
      UNION ALL
      SELECT hotel_filter, 'status', reservation_status, count(*) FROM shown GROUP BY ALL)"""

DASHBOARD_BREAKDOWNS = f"""
SELECT service_filter, target_name,
    if(target_name = 'rating', rating::VARCHAR, reservation_status) AS target_value,
    field_name, field_value, count(*) AS row_count
FROM (UNPIVOT {_DISPLAY_ROWS} ON {", ".join(sql.CATEGORIES)} INTO NAME field_name VALUE field_value),
    {sql.SERVICE_FILTERS}, (VALUES ('rating'), ('status')) targets(target_name)
WHERE {sql.SERVICE_FILTER_CONDITION} AND target_value IS NOT NULL GROUP BY ALL"""

TOP_CLIENTS_BY_SERVICE = f"""
SELECT service_filter, hotel_filter,
    row_number() OVER (PARTITION BY service_filter, hotel_filter
                       ORDER BY count(*) DESC, client_email)::INT AS client_rank,
    client_email, count(*) AS rating_count
FROM {_BY_HOTEL_FILTER}, {sql.SERVICE_FILTERS}
WHERE rating BETWEEN lowest AND highest AND client_email IS NOT NULL
GROUP BY service_filter, hotel_filter, client_email QUALIFY client_rank <= 10"""

TAG_REACH_BY_HOTEL = f"""
SELECT service_filter, hotel_filter, business_category, count(*) AS row_count,
    count(DISTINCT client_email) AS client_count
FROM {_BY_HOTEL_FILTER}
JOIN (SELECT row_id, unnest(business_categories) AS business_category FROM {sql.tags("bookings")})
    USING (row_id), {sql.SERVICE_FILTERS}
WHERE {sql.SERVICE_FILTER_CONDITION} GROUP BY ALL"""

TAG_REACH = f"""
SELECT * EXCLUDE (hotel_filter) FROM ({TAG_REACH_BY_HOTEL}) WHERE hotel_filter = 'All'"""

DASHBOARD_BY_HOTEL_LIST = f"""
WITH pairs AS (
    SELECT concat_ws('|', a, b, c) AS hotel_list, a, b, c, service_filter, lowest, highest
    FROM (VALUES (NULL), ('Unknown')) x(a), (VALUES (NULL), ('airport hotel')) y(b),
        (VALUES (NULL), ('city hotel')) z(c), {sql.SERVICE_FILTERS}),
kept AS MATERIALIZED (
    FROM pairs, {_DISPLAY_ROWS} WHERE (hotel_list = '' OR hotel IN (a, b, c)) AND {sql.SERVICE_FILTER_CONDITION}),
padded AS (FROM pairs LEFT JOIN kept USING (hotel_list, service_filter)),
headline AS (
    SELECT hotel_list, service_filter, count(row_id) AS total,
        if(total = 0, 0, avg(rating)) AS mean, {sql.SERVICE_LEVEL_COUNTS}
    FROM padded GROUP BY hotel_list, service_filter)
SELECT hotel_list, service_filter, 'kpi' AS figure, '' AS target_value,
    unnest(['total', 'avg_rating', 'good', 'neutral', 'bad']) AS field_name, '' AS field_value,
    unnest([total, mean, good, neutral, bad]) AS amount
FROM headline
UNION ALL
SELECT hotel_list, service_filter, 'rating', mark::VARCHAR, '', '', count(*) FILTER (rating = mark)
FROM padded, range(7) scale(mark) GROUP BY ALL
UNION ALL
SELECT hotel_list, service_filter, 'status', reservation_status, '', '', count(*)
FROM kept GROUP BY ALL
UNION ALL
SELECT hotel_list, service_filter, figure,
    if(figure = 'rating', rating::VARCHAR, reservation_status) AS target_value,
    field_name, field_value, count(*)
FROM (UNPIVOT kept ON {", ".join(sql.CATEGORIES)} INTO NAME field_name VALUE field_value),
    (VALUES ('rating'), ('status')) figures(figure)
WHERE target_value IS NOT NULL GROUP BY ALL
UNION ALL
SELECT hotel_list, service_filter, 'top_client', '', '', client_email, count(*)
FROM kept WHERE rating IS NOT NULL AND client_email IS NOT NULL
GROUP BY hotel_list, service_filter, client_email
QUALIFY row_number() OVER (
    PARTITION BY hotel_list, service_filter ORDER BY count(*) DESC, client_email) <= 10
UNION ALL
SELECT hotel_list, service_filter, 'tag_clients', '', '', tag, count(DISTINCT client_email)
FROM kept JOIN (SELECT row_id, unnest(business_categories) AS tag FROM {sql.tags("bookings")})
    USING (row_id) GROUP BY ALL"""
