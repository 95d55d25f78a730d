-- Best model name(s) per stored category by exact mean.
WITH g AS (
  SELECT p.category, m.model_name, sum((e.score * 10)::BIGINT)::BIGINT AS s, count(e.score) AS n
  FROM evaluations e
  JOIN ai_responses r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id
  JOIN prompts p ON r.prompt_id = p.prompt_id
  GROUP BY 1, 2
), k AS (
  SELECT *, s::DOUBLE / n AS mean FROM g WHERE n > 0
)
SELECT category, model_name, ((20 * s + n) // (2 * n))::DOUBLE / 100 AS avg_score,
       count(*) OVER (PARTITION BY category) AS num_models
FROM k
QUALIFY mean = max(mean) OVER (PARTITION BY category)
