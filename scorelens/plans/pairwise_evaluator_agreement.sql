-- Shared items and mean absolute item-score difference per pair of evaluators.
WITH x AS (
  SELECT response_id, criteria_id, evaluator_id, sum(score)::DOUBLE / count(score) AS x
  FROM evaluations WHERE score IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.evaluator_id AS evaluator_a, b.evaluator_id AS evaluator_b, count(*) AS num_shared, avg(abs(a.x - b.x)) AS mean_abs_diff
FROM x a JOIN x b ON a.response_id = b.response_id AND a.criteria_id = b.criteria_id AND a.evaluator_id < b.evaluator_id
GROUP BY 1, 2
