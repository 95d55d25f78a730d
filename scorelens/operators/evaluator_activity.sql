-- Workload and scoring per evaluator id in evaluations.
WITH g AS (
  SELECT evaluator_id, count(*) AS num_scores, count(score) AS n, sum((score * 10)::BIGINT)::BIGINT AS s
  FROM evaluations GROUP BY evaluator_id
)
SELECT g.evaluator_id, v.evaluator_name, v.evaluator_type, g.num_scores, g.num_scores - g.n AS num_null_scores,
       CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_score,
       g.num_scores / (SELECT count(*) FROM evaluations) AS share_of_rows
FROM g LEFT JOIN evaluators v ON v.evaluator_id = g.evaluator_id
