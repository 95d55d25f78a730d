-- Each response with its first score within 72 hours, and whether its time has run out.
WITH t AS (
  SELECT greatest((SELECT max(generated_at) FROM ai_responses), (SELECT max(evaluated_at) FROM evaluations)) AS latest
), r AS (
  SELECT response_id, min((generated_at, model_id)) AS first FROM ai_responses GROUP BY 1
), s AS (
  SELECT response_id, first[1] AS generated_at, first[2] AS model_id,
         (SELECT min(evaluated_at) FROM evaluations e WHERE e.response_id = r.response_id AND evaluated_at <= r.first[1] + INTERVAL 72 HOUR) AS first_at
  FROM r
)
SELECT response_id, model_id, generated_at, first_at AS first_evaluated_at,
       CASE WHEN first_at IS NOT NULL THEN 'reviewed' WHEN latest > generated_at + INTERVAL 72 HOUR THEN 'overdue' ELSE 'open' END AS status
FROM s, t
