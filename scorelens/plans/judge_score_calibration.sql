-- Per criterion, least-squares line from mean judge score to mean person score on shared items.
WITH t AS (
  SELECT e.response_id, e.criteria_id, e.score,
         CASE WHEN v.evaluator_type = 'llm_judge' THEN 'judge' WHEN v.evaluator_type IN ('human', 'expert') THEN 'person' END AS kind
  FROM evaluations e JOIN evaluators v ON e.evaluator_id = v.evaluator_id
  WHERE e.score IS NOT NULL
), i AS (
  SELECT response_id, criteria_id,
         avg(score::DOUBLE) FILTER (WHERE kind = 'judge') AS x, avg(score::DOUBLE) FILTER (WHERE kind = 'person') AS y
  FROM t WHERE kind IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT c.criteria_name, count(*) AS num_items, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
         corr(x, y) AS r, var_pop(x) AS vx, var_pop(y) AS vy
  FROM i JOIN evaluation_criteria c ON i.criteria_id = c.criteria_id
  WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1
)
SELECT criteria_name, num_items, CASE WHEN vx > 0 THEN slope END AS slope, CASE WHEN vx > 0 THEN intercept END AS intercept,
       CASE WHEN vx > 0 AND vy > 0 THEN r * r END AS r2
FROM g WHERE num_items >= 2
