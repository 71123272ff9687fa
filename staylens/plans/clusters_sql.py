"""DuckDB reference queries for the ``clusters`` jobs."""

from staylens.plans import shared_sql as sql


def _centroids(table: str) -> str:
    return f"""(
    SELECT cluster_id, [x / coalesce(nullif(sqrt(list_dot_product(mean, mean)), 0), 1)
                        FOR x IN mean] AS centroid
    FROM (SELECT cluster_id, list(x ORDER BY place) AS mean
          FROM (SELECT cluster_id, place, avg(unit[place]) AS x
                FROM {table}, range(1, 385) d(place) GROUP BY ALL)
          GROUP BY cluster_id))"""


def _linkage_step(step: int) -> str:
    """Build the CTE for one average-linkage merge, keying clusters by minimum rank (``leader``)."""
    return f"""
    linked{step + 1} AS MATERIALIZED (
        SELECT comment_rank, if(leader = high, low, leader) AS leader
        FROM linked{step} LEFT JOIN (
            SELECT a.leader AS low, b.leader AS high
            FROM linked{step} a JOIN linked{step} b ON a.leader < b.leader
            JOIN distances ON one = a.comment_rank AND other = b.comment_rank
            WHERE (SELECT count(DISTINCT leader) FROM linked{step}) > 10
            GROUP BY low, high ORDER BY round(avg(distance), 12), low, high LIMIT 1) ON true),"""


def cluster_ctes(history_table: str) -> str:
    """Build the CTEs for cluster membership (``members``) and text assignments (``assigned``)."""
    return f"""
    units AS MATERIALIZED (
        SELECT comment_clean, [x / length FOR x IN v] AS unit
        FROM (SELECT {sql.CLEAN_COMMENT} AS comment_clean,
                  arg_min(embedding, vector_id)::DOUBLE[] AS v,
                  sqrt(list_dot_product(v, v)) AS length
              FROM comment_vectors
              WHERE {sql.is_valid_vector("embedding", 384)} AND len([x FOR x IN embedding IF x != 0]) > 0
              GROUP BY comment_clean)
        WHERE comment_clean != ''),
    complaints AS MATERIALIZED (
        FROM {sql.top_complaints(history_table)} JOIN units USING (comment_clean)),
    distances AS MATERIALIZED (
        SELECT a.comment_rank AS one, b.comment_rank AS other,
            1 - list_dot_product(a.unit, b.unit) AS distance
        FROM complaints a, complaints b),
    linked0 AS MATERIALIZED (SELECT comment_rank, comment_rank AS leader FROM complaints),
    {"".join(map(_linkage_step, range(10)))}
    members AS MATERIALIZED (
        SELECT complaints.*, (dense_rank() OVER (ORDER BY leader) - 1)::INT AS cluster_id
        FROM complaints JOIN linked10 USING (comment_rank)),
    samples AS (
        SELECT cluster_id, list(comment_clean ORDER BY comment_rank)[:3] AS sample_comments
        FROM members GROUP BY cluster_id),
    assigned AS MATERIALIZED (
        SELECT comment_clean, u.unit, c.cluster_id, list_dot_product(u.unit, centroid) AS similarity
        FROM units u LEFT JOIN members m USING (comment_clean), {_centroids("members")} c
        QUALIFY row_number() OVER (PARTITION BY comment_clean
            ORDER BY c.cluster_id IS DISTINCT FROM m.cluster_id,
                similarity DESC, c.cluster_id) = 1)"""


CLUSTER_TOP_COMPLAINTS = f"""
WITH {cluster_ctes("bookings")}
SELECT comment_rank, comment_clean, cluster_id, sample_comments
FROM members JOIN samples USING (cluster_id)"""

ASSIGN_COMMENT_CLUSTERS = f"""
WITH {cluster_ctes("bookings")}
SELECT row_id, coalesce(cluster_id, -1) AS cluster_id, similarity, sample_comments
FROM (SELECT row_id, {sql.CLEAN_COMMENT} AS comment_clean FROM bookings)
LEFT JOIN assigned USING (comment_clean) LEFT JOIN samples USING (cluster_id)"""

COMMENT_CLUSTER_CENTROIDS = f"""
WITH {cluster_ctes("bookings")},
texts AS MATERIALIZED (
    FROM (SELECT {sql.CLEAN_COMMENT} AS comment_clean, count(*) AS n FROM bookings GROUP BY ALL)
    JOIN assigned USING (comment_clean))
SELECT cluster_id, sum(n)::BIGINT AS row_count, count(*) AS text_count,
    any_value(centroid) AS centroid, avg(closeness) AS mean_similarity,
    list(comment_clean ORDER BY round(closeness, 9) DESC, comment_clean)[:3] AS typical_comments
FROM (SELECT *, list_dot_product(unit, centroid) AS closeness
      FROM texts JOIN {_centroids("texts")} USING (cluster_id))
GROUP BY cluster_id"""
