-- Average score per model name and stored difficulty level.
WITH g AS (
  SELECT m.model_name, p.difficulty_level, sum((e.score * 10)::BIGINT)::BIGINT AS s, count(e.score) AS n, count(*) AS c
  FROM evaluations e
  JOIN ai_responses r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id
  JOIN prompts p ON r.prompt_id = p.prompt_id
  GROUP BY 1, 2
)
SELECT model_name, difficulty_level, CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_score,
       c AS num_evaluations
FROM g
