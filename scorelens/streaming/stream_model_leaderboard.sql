-- Leaderboard over evaluations with each evaluation id counted once.
WITH e AS (SELECT DISTINCT * FROM evaluations), g AS (
  SELECT m.model_name, sum((e.score * 10)::BIGINT)::BIGINT AS s, count(e.score) AS n, count(*) AS c
  FROM e JOIN ai_responses r ON e.response_id = r.response_id JOIN llm_models m ON r.model_id = m.model_id
  GROUP BY m.model_name
)
SELECT model_name, CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_score, c AS num_evaluations FROM g
