-- Correlation of per-response mean scores between pairs of criteria scored on the same response.
WITH p AS (
  SELECT e.response_id, c.criteria_name, avg(e.score::DOUBLE) AS x
  FROM evaluations e JOIN evaluation_criteria c ON e.criteria_id = c.criteria_id
  WHERE e.score IS NOT NULL GROUP BY e.response_id, e.criteria_id, c.criteria_name
)
SELECT a.criteria_name AS criterion_a, b.criteria_name AS criterion_b, count(*) AS num_responses, corr(a.x, b.x) AS correlation
FROM p a JOIN p b ON a.response_id = b.response_id AND a.criteria_name < b.criteria_name
GROUP BY 1, 2
