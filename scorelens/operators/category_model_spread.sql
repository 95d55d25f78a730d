-- Best and worst model means per stored category and their gap.
WITH g AS (
  SELECT p.category, m.model_name, sum((e.score * 10)::BIGINT)::BIGINT AS s, count(e.score) AS n
  FROM evaluations e
  JOIN ai_responses r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id
  JOIN prompts p ON r.prompt_id = p.prompt_id
  GROUP BY 1, 2
), k AS (
  SELECT category, s::DECIMAL(38,0) / (10 * n) AS mean FROM g WHERE n > 0
)
SELECT category, round(max(mean), 2)::DOUBLE AS best_avg_score, round(min(mean), 2)::DOUBLE AS worst_avg_score,
       round(max(mean) - min(mean), 2)::DOUBLE AS spread, count(*) AS num_models
FROM k GROUP BY category
