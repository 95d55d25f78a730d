-- The strongest lasting change in each evaluator's deviation from others who scored the same items.
WITH e AS (
  SELECT DISTINCT ON (evaluation_id) * FROM evaluations
), s AS (
  SELECT response_id, criteria_id, evaluator_id, evaluated_at::DATE AS day, score::DOUBLE AS x FROM e WHERE score IS NOT NULL
), i AS (
  SELECT response_id, criteria_id, evaluator_id, sum(x) AS t, count(*) AS n FROM s GROUP BY ALL
), d AS (
  SELECT s.evaluator_id, day, x - sum(i.t) / sum(i.n) AS dev
  FROM (SELECT *, row_number() OVER () AS k FROM s) s
  JOIN i ON s.response_id = i.response_id AND s.criteria_id = i.criteria_id AND s.evaluator_id <> i.evaluator_id
  GROUP BY k, s.evaluator_id, day, x
), w AS (
  SELECT evaluator_id, count(*) AS n, stddev_samp(dev) AS sd FROM d GROUP BY 1
), c AS (
  SELECT a.evaluator_id, a.day, count(*) FILTER (d.day < a.day) AS n1, count(*) FILTER (d.day >= a.day) AS n2,
         avg(dev) FILTER (d.day >= a.day) - avg(dev) FILTER (d.day < a.day) AS change
  FROM (SELECT DISTINCT evaluator_id, day FROM d) a JOIN d ON a.evaluator_id = d.evaluator_id
  GROUP BY 1, 2
), r AS (
  SELECT c.*, abs(change) * sqrt(n1 * n2 / (n1 + n2)) / sd AS strength
  FROM c JOIN w USING (evaluator_id) WHERE n1 >= 20 AND n2 >= 20 AND sd > 1e-9
)
SELECT evaluator_id, day AS shift_date, change, strength, strength >= 4 AS is_alarm
FROM r QUALIFY row_number() OVER (PARTITION BY evaluator_id ORDER BY strength DESC, day) = 1
