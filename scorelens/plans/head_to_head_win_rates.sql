-- Wins, losses and ties of each pair of model names on shared prompts by exact prompt mean.
WITH p AS (
  SELECT r.prompt_id, m.model_name, sum((e.score * 10)::BIGINT)::BIGINT AS s, count(e.score) AS n
  FROM evaluations e JOIN ai_responses r ON e.response_id = r.response_id JOIN llm_models m ON r.model_id = m.model_id
  GROUP BY 1, 2 HAVING count(e.score) > 0
), o AS (
  SELECT a.model_name AS model_a, b.model_name AS model_b, sign(a.s::HUGEINT * b.n - b.s::HUGEINT * a.n) AS sg
  FROM p a JOIN p b ON a.prompt_id = b.prompt_id AND a.model_name < b.model_name
)
SELECT model_a, model_b, count(*) AS num_prompts, count(*) FILTER (WHERE sg > 0) AS wins_a,
       count(*) FILTER (WHERE sg < 0) AS wins_b, count(*) FILTER (WHERE sg = 0) AS ties
FROM o GROUP BY 1, 2
