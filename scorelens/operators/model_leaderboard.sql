-- Average score per model name over joined rows, with the joined row count.
WITH j AS (
  SELECT m.model_name, e.score
  FROM evaluations e
  JOIN ai_responses r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id
), g AS (
  SELECT model_name, sum((score * 10)::BIGINT)::BIGINT AS s, count(score) AS n, count(*) AS num_evaluations
  FROM j GROUP BY model_name
)
SELECT model_name,
       CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_score,
       num_evaluations
FROM g
