-- Scores on easy, medium and hard prompts by month of generation.
WITH g AS (
  SELECT m.model_name, date_trunc('month', r.generated_at)::DATE AS month, count(*) AS num_scores,
         avg(e.score::DOUBLE) FILTER (p.difficulty_level = 'easy') AS easy_score,
         avg(e.score::DOUBLE) FILTER (p.difficulty_level = 'medium') AS medium_score,
         avg(e.score::DOUBLE) FILTER (p.difficulty_level = 'hard') AS hard_score
  FROM evaluations e JOIN ai_responses r USING (response_id) JOIN llm_models m USING (model_id) JOIN prompts p USING (prompt_id)
  WHERE e.score IS NOT NULL AND p.difficulty_level IN ('easy', 'medium', 'hard')
  GROUP BY ALL
), d AS (
  SELECT *, hard_score - easy_score AS hard_gap FROM g
)
SELECT *, hard_gap - (SELECT arg_max(b.hard_gap, b.month) FROM d b
                      WHERE b.model_name = d.model_name AND b.month < d.month AND b.hard_gap IS NOT NULL) AS gap_change
FROM d
