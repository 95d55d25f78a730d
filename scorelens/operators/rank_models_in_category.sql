-- Rank of each model name within each stored category by unrounded mean, null highest.
WITH g AS (
  SELECT p.category, m.model_name, sum((e.score * 10)::BIGINT)::BIGINT AS s, count(e.score) AS n
  FROM evaluations e
  JOIN ai_responses r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id
  JOIN prompts p ON r.prompt_id = p.prompt_id
  GROUP BY p.category, m.model_name
)
SELECT category, model_name,
       CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_score,
       rank() OVER (PARTITION BY category ORDER BY CASE WHEN n > 0 THEN s::DOUBLE / n END DESC NULLS FIRST)::BIGINT AS rank_in_category
FROM g
