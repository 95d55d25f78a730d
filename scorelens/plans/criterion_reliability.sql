-- Krippendorff's alpha from all pairs of ratings.
WITH x AS (
  SELECT response_id, criteria_id, evaluator_id, avg(score::DOUBLE) AS x
  FROM evaluations WHERE score IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, count(*) OVER (PARTITION BY response_id, criteria_id) AS m FROM x QUALIFY m > 1
), observed AS (
  SELECT a.criteria_id, sum((a.x - b.x) ** 2 / (a.m - 1)) AS d
  FROM r a JOIN r b ON a.response_id = b.response_id AND a.criteria_id = b.criteria_id GROUP BY a.criteria_id
), v AS (
  SELECT criteria_id, round(x, 9) AS x, count(*) AS n FROM r GROUP BY ALL
), expected AS (
  SELECT a.criteria_id, sum(a.n * b.n * (a.x - b.x) ** 2) AS d FROM v a JOIN v b ON a.criteria_id = b.criteria_id GROUP BY a.criteria_id
), n AS (
  SELECT criteria_id, count(DISTINCT response_id) AS num_responses, count(*) AS num_ratings FROM r GROUP BY criteria_id
)
SELECT c.criteria_id, c.criteria_name, n.num_responses, n.num_ratings,
       CASE WHEN e.d > 0 THEN 1 - (o.d / n.num_ratings) / (e.d / (n.num_ratings * (n.num_ratings - 1))) END AS alpha
FROM n JOIN observed o USING (criteria_id) JOIN expected e USING (criteria_id) JOIN evaluation_criteria c USING (criteria_id)
