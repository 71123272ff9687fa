"""DuckDB reference queries for the ``comments`` jobs."""

from staylens.plans import shared_sql as sql

CLEAN_COMMENTS = f"""
SELECT row_id, {sql.CLEAN_COMMENT} AS comment_clean, {sql.QUOTABLE} AS is_quotable FROM bookings"""

TAG_COMMENTS = f"SELECT * FROM {sql.tags('bookings')}"

COMMENT_FUNNEL = f"""
SELECT count(*) AS total_rows, count(comments) AS with_comment,
    count(*) FILTER (bad) AS bad_reviews, count(*) FILTER (bad AND text != '') AS after_cleaning,
    count(DISTINCT text) FILTER (bad AND text != '') AS distinct_comments
FROM (SELECT comments, {sql.RATING} <= 2 AND {sql.COMMENT} != '' AS bad, {sql.CLEAN_COMMENT} AS text
      FROM bookings)"""

TOP_COMMENTS_BY_RATING = f"""
SELECT rating,
    row_number() OVER (PARTITION BY rating ORDER BY count(*) DESC, comment_text)::INT
        AS comment_rank,
    comment_text, count(*) AS row_count
FROM (SELECT {sql.RATING} AS rating, {sql.COMMENT} AS comment_text FROM bookings)
GROUP BY rating, comment_text QUALIFY comment_rank <= 10"""

TOP_COMMENTS_BY_CLIENT = f"""
SELECT client_email, list(text ORDER BY n DESC, text)[:10] AS top_comments,
    list(n ORDER BY n DESC, text)[:10] AS top_counts
FROM (SELECT {sql.CLIENT} AS client_email, {sql.COMMENT} AS text, count(*) AS n
      FROM bookings GROUP BY ALL)
WHERE client_email IS NOT NULL GROUP BY client_email"""

TOP_BAD_COMMENTS = f"SELECT * FROM {sql.top_complaints('bookings')}"

COMMENT_INDEX = f"""
SELECT rating, field_name, field_value, comment_text, count(*) AS row_count
FROM (UNPIVOT (SELECT *, 'ALL' AS "ALL" FROM {sql.display_rows("bookings")})
      ON "ALL", {", ".join(sql.CATEGORIES)} INTO NAME field_name VALUE field_value)
WHERE rating IS NOT NULL GROUP BY ALL"""

_DOCUMENTS = f"""(
    SELECT DISTINCT {sql.RATING} AS rating, {sql.COMMENT} AS comment_text
    FROM bookings WHERE {sql.RATING} IS NOT NULL AND {sql.QUOTABLE})"""

KEY_PHRASES_BY_RATING = f"SELECT * FROM {sql.key_phrases(_DOCUMENTS, 'rating')}"
