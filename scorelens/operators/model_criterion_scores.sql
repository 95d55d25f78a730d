-- Average score per model name and criterion name.
WITH g AS (
  SELECT m.model_name, c.criteria_name, sum((e.score * 10)::BIGINT)::BIGINT AS s, count(e.score) AS n
  FROM evaluations e
  JOIN ai_responses r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id
  JOIN evaluation_criteria c ON e.criteria_id = c.criteria_id
  GROUP BY m.model_name, c.criteria_name
)
SELECT model_name, criteria_name,
       CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_score
FROM g
