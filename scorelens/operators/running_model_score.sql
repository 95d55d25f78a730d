-- Daily mean per model name and response date, with the running mean of daily means.
WITH d AS (
  SELECT m.model_name, r.generated_at::DATE AS response_date,
         sum((e.score * 10)::BIGINT)::BIGINT AS s, count(e.score) AS n
  FROM evaluations e
  JOIN ai_responses r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id
  GROUP BY 1, 2
), q AS (
  SELECT model_name, response_date, s, n,
         CASE WHEN n > 0 THEN (200000000 * s + n) // (2 * n) END AS dm
  FROM d
), w AS (
  SELECT model_name, response_date, s, n,
         sum(dm) OVER (PARTITION BY model_name ORDER BY response_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS u,
         count(dm) OVER (PARTITION BY model_name ORDER BY response_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS j
  FROM q
)
SELECT model_name, response_date,
       CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n))::DOUBLE / 100 END AS daily_avg_score,
       CASE WHEN j > 0 THEN ((2 * u + j * 10000000) // (2 * j * 10000000))::DOUBLE / 100 END AS running_avg_score
FROM w
