-- 10th, 50th and 90th percentile per model name: the smallest score whose running count reaches q * n.
WITH h AS (
  SELECT m.model_name, e.score, count(*) AS c
  FROM evaluations e JOIN ai_responses r ON e.response_id = r.response_id JOIN llm_models m ON r.model_id = m.model_id
  WHERE e.score IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT model_name, score,
         sum(c) OVER (PARTITION BY model_name ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(c) OVER (PARTITION BY model_name) AS n
  FROM h
)
SELECT model_name,
       min(score) FILTER (WHERE cum >= ceil(n * 0.1))::DOUBLE AS p10,
       min(score) FILTER (WHERE cum >= ceil(n * 0.5))::DOUBLE AS p50,
       min(score) FILTER (WHERE cum >= ceil(n * 0.9))::DOUBLE AS p90
FROM w GROUP BY model_name
