-- Average score per model name and stored evaluator type.
WITH g AS (
  SELECT m.model_name, v.evaluator_type, sum((e.score * 10)::BIGINT)::BIGINT AS s, count(e.score) AS n, count(*) AS c
  FROM evaluations e
  JOIN ai_responses r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id
  JOIN evaluators v ON e.evaluator_id = v.evaluator_id
  GROUP BY 1, 2
)
SELECT model_name, evaluator_type, CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_score,
       c AS num_evaluations
FROM g
