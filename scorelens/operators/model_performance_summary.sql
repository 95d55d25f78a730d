-- Average score and joined row count per (model name, stored category, criterion name).
WITH g AS (
  SELECT m.model_name, p.category, c.criteria_name,
         sum((e.score * 10)::BIGINT)::BIGINT AS s, count(e.score) AS n, count(*) AS num_evaluations
  FROM evaluations e
  JOIN ai_responses r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id
  JOIN prompts p ON r.prompt_id = p.prompt_id
  JOIN evaluation_criteria c ON e.criteria_id = c.criteria_id
  GROUP BY 1, 2, 3
)
SELECT model_name, category, criteria_name,
       CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_score, num_evaluations
FROM g
