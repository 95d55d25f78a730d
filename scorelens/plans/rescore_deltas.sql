-- Re-scored keys per evaluator, how many changed, and the mean absolute change.
WITH e AS (SELECT DISTINCT * FROM evaluations), k AS (
  SELECT response_id, evaluator_id, criteria_id, count(*) AS n,
         arg_min_null(score, evaluation_id) AS first_score, arg_max_null(score, evaluation_id) AS last_score
  FROM e GROUP BY 1, 2, 3 HAVING count(*) > 1
)
SELECT evaluator_id, count(*) AS num_rescored,
       count(*) FILTER (WHERE first_score IS DISTINCT FROM last_score) AS num_changed,
       avg(abs(last_score - first_score))::DOUBLE AS mean_abs_change
FROM k GROUP BY 1
