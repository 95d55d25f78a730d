-- Top 20 responses whose exact mean beats the mean of every score in evaluations.
WITH o AS (
  SELECT sum((score * 10)::BIGINT)::BIGINT AS s, count(score) AS n FROM evaluations
), g AS (
  SELECT r.response_id, m.model_name, sum((e.score * 10)::BIGINT)::BIGINT AS s, count(e.score) AS n
  FROM evaluations e
  JOIN ai_responses r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id
  GROUP BY r.response_id, m.model_name
)
SELECT g.response_id, g.model_name, ((20 * g.s + g.n) // (2 * g.n))::DOUBLE / 100 AS avg_score
FROM g, o
WHERE g.n > 0 AND g.s::HUGEINT * o.n > o.s::HUGEINT * g.n
ORDER BY avg_score DESC NULLS FIRST, g.response_id
LIMIT 20
