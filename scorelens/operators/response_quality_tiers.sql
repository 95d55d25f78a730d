-- Top 30 responses by rounded mean (nulls first) with their quality tier.
WITH g AS (
  SELECT r.response_id, m.model_name, p.category, sum((e.score * 10)::BIGINT)::BIGINT AS s, count(e.score) AS n
  FROM evaluations e
  JOIN ai_responses r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id
  JOIN prompts p ON r.prompt_id = p.prompt_id
  GROUP BY r.response_id, m.model_name, p.category
), a AS (
  SELECT response_id, model_name, category,
         CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_score
  FROM g
)
SELECT response_id, model_name, category, avg_score,
       CASE WHEN avg_score >= 9 THEN 'Excellent' WHEN avg_score >= 7 THEN 'Good'
            WHEN avg_score >= 5 THEN 'Average' ELSE 'Needs Improvement' END AS quality_tier
FROM a
ORDER BY avg_score DESC NULLS FIRST, response_id
LIMIT 30
