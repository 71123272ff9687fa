"""DuckDB reference queries for the ``evaluation`` jobs."""

from staylens.plans import shared_sql as sql

SCORED = f"""(
    SELECT *, {sql.softmax("rating_scores")} AS probabilities,
        list_position(rating_scores, list_max(rating_scores)) - 1 AS ml_rating,
        round(list_dot_product(probabilities, {sql.RISKS}), 1) AS sla_risk
    FROM model_scores WHERE {sql.is_valid_vector("rating_scores", 7)})"""
RISK_SCORE = f"round(0.6 * {sql.RISKS}[predicted_rating + 1] + 0.4 * sla_risk, 1)"

_LABELLED_PREDICTIONS = f"""(
    SELECT model_name, probabilities, ml_rating, truth, hotel
    FROM {SCORED}
    JOIN (SELECT row_id, {sql.RATING} AS truth, {sql.shown("hotel")} AS hotel FROM bookings)
        USING (row_id)
    WHERE truth IS NOT NULL)"""


def _roc_auc_query(group_keys: str) -> str:
    """Build a ROC AUC query using the Mann-Whitney U statistic, with average ranks for ties."""
    return f"""
    SELECT {group_keys}, rating, count(*) FILTER (positive) AS positives,
        count(*) - positives AS negatives,
        (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS roc_auc
    FROM (SELECT *, (rank() OVER by_chance + count(*) OVER by_chance) / 2 AS mid_rank
          FROM (SELECT {group_keys}, mark::INT AS rating, truth = mark AS positive,
                    round(probabilities[mark + 1], 12) AS chance
                FROM {_LABELLED_PREDICTIONS}, range(7) scale(mark))
          WINDOW by_chance AS (PARTITION BY {group_keys}, rating ORDER BY chance))
    GROUP BY {group_keys}, rating"""


SCORE_PROBABILITIES = (
    f"SELECT score_id, model_name, probabilities, ml_rating FROM {SCORED}"
)

RATING_CONFUSION_COUNTS = f"""
SELECT model_name, t::INT AS true_rating, p::INT AS predicted_rating,
    count(*) FILTER (truth = t AND ml_rating = p) AS case_count
FROM {_LABELLED_PREDICTIONS}, range(7) truths(t), range(7) predictions(p) GROUP BY ALL"""

PER_CLASS_METRICS = f"""
WITH classes AS (
    SELECT model_name, mark::VARCHAR AS class_name, support,
        coalesce(hits / nullif(predicted, 0), 0) AS precision_score,
        coalesce(hits / nullif(support, 0), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1
    FROM (SELECT model_name, mark, count(*) FILTER (truth = mark) AS support,
              count(*) FILTER (ml_rating = mark) AS predicted,
              count(*) FILTER (truth = mark AND ml_rating = mark) AS hits
          FROM {_LABELLED_PREDICTIONS}, range(7) scale(mark) GROUP BY ALL)
    WHERE support + predicted > 0)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro', sum(support)::BIGINT, avg(precision_score), avg(recall_score), avg(f1)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum(support)::BIGINT, weighted_avg(precision_score, support),
    weighted_avg(recall_score, support), weighted_avg(f1, support)
FROM classes GROUP BY model_name"""

ROC_AUC_BY_CLASS = _roc_auc_query("model_name")

ROC_AUC_BY_HOTEL = _roc_auc_query("model_name, hotel")

SELECT_BEST_MODEL = f"""
SELECT model_name, support AS case_count, f1 AS weighted_f1, weighted_auc,
    0.6 * f1 + 0.4 * weighted_auc AS final_score,
    row_number() OVER (ORDER BY final_score DESC, model_name)::INT AS model_rank,
    model_rank = 1 AS is_best
FROM ({PER_CLASS_METRICS})
JOIN (SELECT model_name, if(min(positives) = 0, 0, weighted_avg(roc_auc, positives)) AS weighted_auc
      FROM ({ROC_AUC_BY_CLASS}) GROUP BY model_name) USING (model_name)
WHERE class_name = 'weighted'"""

BOOKING_NARRATIVES = f"""
SELECT score_id, row_id, ml_rating AS predicted_rating, sla_risk, {RISK_SCORE} AS risk_score,
    CASE WHEN ml_rating >= 5 THEN 'Excellent service.' WHEN ml_rating = 4 THEN 'Positive service.'
         WHEN ml_rating = 3 THEN 'Average service.' WHEN ml_rating = 2 THEN 'Service quality issue.'
         ELSE 'High dissatisfaction.' END
    || if(length(text) > 5, ' Customer feedback: ''' || text || '''.',
          ' No direct feedback available; insights derived from operational signals.')
    || printf(' SLA risk %.1f%%. Operational risk %.1f%%.', sla_risk, risk_score) AS narrative
FROM {SCORED} JOIN (SELECT row_id, {sql.COMMENT} AS text FROM bookings) USING (row_id)"""
