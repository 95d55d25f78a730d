-- Scores per evaluation day and stored evaluator type, each evaluation id once.
WITH e AS (SELECT DISTINCT * FROM evaluations), g AS (
  SELECT e.evaluated_at::DATE AS evaluation_date, v.evaluator_type, count(*) AS num_scores,
         count(*) - count(e.score) AS num_null_scores, sum((e.score * 10)::BIGINT)::BIGINT AS s, count(e.score) AS n
  FROM e LEFT JOIN evaluators v ON v.evaluator_id = e.evaluator_id
  GROUP BY 1, 2
)
SELECT evaluation_date, evaluator_type, num_scores, num_null_scores,
       CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_score
FROM g
