-- (model name, category) pairs whose exact mean is strictly below 6.
WITH g AS (
  SELECT p.category, m.model_name, sum((e.score * 10)::BIGINT)::BIGINT AS s, count(e.score) AS n, count(*) AS c
  FROM evaluations e
  JOIN ai_responses r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id
  JOIN prompts p ON r.prompt_id = p.prompt_id
  GROUP BY p.category, m.model_name
)
SELECT model_name, category, ((20 * s + n) // (2 * n))::DOUBLE / 100 AS avg_score, c AS num_scores
FROM g WHERE n > 0 AND s < 60 * n
