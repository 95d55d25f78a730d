-- Responses per model name and how many have at least one evaluation row.
WITH r AS (
  SELECT r.model_id, r.response_id IN (SELECT response_id FROM evaluations) AS scored
  FROM ai_responses r
), g AS (
  SELECT m.model_name, count(r.model_id) AS num_responses, count(*) FILTER (WHERE r.scored) AS num_evaluated
  FROM llm_models m LEFT JOIN r ON r.model_id = m.model_id
  GROUP BY m.model_name
)
SELECT model_name, num_responses, num_evaluated, num_responses - num_evaluated AS num_unevaluated,
       CASE WHEN num_responses > 0 THEN num_evaluated / num_responses END AS share_evaluated
FROM g
