-- Leniency per evaluator and month of its first score on the item.
WITH x AS (
  SELECT response_id, criteria_id, evaluator_id, sum(score)::DOUBLE / count(score) AS x,
         date_trunc('month', min(evaluated_at))::DATE AS month
  FROM evaluations WHERE score IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT a.evaluator_id, a.month, a.x - avg(b.x) AS residual
  FROM x a JOIN x b ON a.response_id = b.response_id AND a.criteria_id = b.criteria_id AND a.evaluator_id <> b.evaluator_id
  GROUP BY a.response_id, a.criteria_id, a.evaluator_id, a.x, a.month
)
SELECT evaluator_id, month, count(*) AS num_items, avg(residual) AS leniency FROM r GROUP BY 1, 2
