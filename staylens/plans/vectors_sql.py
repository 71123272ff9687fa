"""DuckDB reference queries for the ``vectors`` jobs."""

from staylens.plans import shared_sql as sql


def _term_counts(table: str) -> str:
    return rf"""(
    SELECT row_id, term, count(*) AS occurrences
    FROM (SELECT row_id, unnest(w || [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))]) AS term
          FROM (SELECT row_id, regexp_extract_all({sql.lower("comments")}, '[\pL\pN_]{{2,}}') AS w
                FROM {table}))
    GROUP BY ALL)"""


COMMENT_VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, term_count, document_count,
    ln((1 + (SELECT count(*) FROM bookings)) / (1 + document_count)) + 1 AS idf
FROM (SELECT term, sum(occurrences)::BIGINT AS term_count, count(*) AS document_count
      FROM {_term_counts("bookings")} GROUP BY term HAVING document_count >= 3
      ORDER BY term_count DESC, term LIMIT 5000)"""

COMMENT_TFIDF = f"""
SELECT origin, row_id, term, occurrences::INT AS occurrences,
    occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY origin, row_id))
        AS weight
FROM (SELECT 'history' AS origin, * FROM {_term_counts("bookings")}
      UNION ALL SELECT 'incoming', * FROM {_term_counts(sql.INCOMING)})
JOIN ({COMMENT_VOCABULARY}) USING (term)"""
