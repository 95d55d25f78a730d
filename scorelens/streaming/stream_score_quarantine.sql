-- Evaluation ids failing a check, with the first failing check.
WITH e AS (SELECT DISTINCT * FROM evaluations), f AS (
  SELECT e.evaluation_id,
         CASE WHEN e.score < 1 OR e.score > 10 THEN 'score_range'
              WHEN e.response_id NOT IN (SELECT response_id FROM ai_responses) THEN 'unknown_response'
              WHEN e.evaluator_id NOT IN (SELECT evaluator_id FROM evaluators) THEN 'unknown_evaluator'
              WHEN e.criteria_id NOT IN (SELECT criteria_id FROM evaluation_criteria) THEN 'unknown_criterion'
         END AS reason
  FROM e
)
SELECT * FROM f WHERE reason IS NOT NULL
