-- Rank of each model name within each normalised category after removing duplicate prompts.
WITH d AS (
  SELECT prompt_id FROM prompts p
  WHERE EXISTS (SELECT 1 FROM prompts q WHERE q.prompt_text = p.prompt_text AND q.prompt_id < p.prompt_id)
), cp AS (
  SELECT prompt_id, lower(trim(category, ' ')) AS category FROM prompts WHERE prompt_id NOT IN (SELECT prompt_id FROM d)
), cr AS (
  SELECT * FROM ai_responses WHERE prompt_id NOT IN (SELECT prompt_id FROM d)
), ce AS (
  SELECT * FROM evaluations
  WHERE response_id NOT IN (SELECT response_id FROM ai_responses WHERE prompt_id IN (SELECT prompt_id FROM d))
), g AS (
  SELECT p.category, m.model_name, sum((e.score * 10)::BIGINT)::BIGINT AS s, count(e.score) AS n
  FROM ce e JOIN cr r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id JOIN cp p ON r.prompt_id = p.prompt_id
  GROUP BY 1, 2
)
SELECT category, model_name, CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_score,
       rank() OVER (PARTITION BY category ORDER BY CASE WHEN n > 0 THEN s::DOUBLE / n END DESC NULLS FIRST)::BIGINT AS rank_in_category
FROM g
