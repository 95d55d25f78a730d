-- Scored responses per model name and quality tier.
WITH g AS (
  SELECT r.response_id, m.model_name, sum((e.score * 10)::BIGINT)::BIGINT AS s, count(e.score) AS n
  FROM evaluations e
  JOIN ai_responses r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id
  GROUP BY r.response_id, m.model_name
), a AS (
  SELECT model_name, CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_score FROM g
)
SELECT model_name,
       CASE WHEN avg_score >= 9 THEN 'Excellent' WHEN avg_score >= 7 THEN 'Good'
            WHEN avg_score >= 5 THEN 'Average' ELSE 'Needs Improvement' END AS quality_tier,
       count(*) AS num_responses
FROM a GROUP BY 1, 2
