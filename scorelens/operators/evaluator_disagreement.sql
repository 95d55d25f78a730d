-- Top 20 responses by sample standard deviation of all scores, among multi-evaluator responses.
WITH g AS (
  SELECT r.response_id, m.model_name, stddev_samp(e.score::DOUBLE) AS sd, count(DISTINCT e.evaluator_id) AS k
  FROM evaluations e
  JOIN ai_responses r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id
  GROUP BY r.response_id, m.model_name
)
SELECT response_id, model_name, round(sd, 2) AS score_disagreement, k AS num_evaluators
FROM g WHERE k > 1
ORDER BY score_disagreement DESC NULLS LAST, response_id
LIMIT 20
