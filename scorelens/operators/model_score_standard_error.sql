-- Mean, sample standard deviation, standard error and 95% interval of scores per model name.
WITH g AS (
  SELECT m.model_name, count(e.score) AS num_scores, avg(e.score::DOUBLE) AS mean_score,
         CASE WHEN count(e.score) > 1 THEN stddev_samp(e.score::DOUBLE) END AS score_stddev
  FROM evaluations e
  JOIN ai_responses r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id
  GROUP BY m.model_name
)
SELECT model_name, num_scores, mean_score, score_stddev,
       score_stddev / sqrt(num_scores) AS std_error,
       mean_score - 1.96 * score_stddev / sqrt(num_scores) AS ci_low,
       mean_score + 1.96 * score_stddev / sqrt(num_scores) AS ci_high
FROM g
