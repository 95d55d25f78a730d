-- Rows read, accepted and rejected per table when constraints are enforced parents first.
WITH m AS (
  SELECT DISTINCT model_id FROM llm_models
  WHERE model_id IS NOT NULL AND model_name IS NOT NULL AND coalesce(length(model_name) <= 100, true)
    AND coalesce(length(provider) <= 100, true) AND coalesce(length(version) <= 50, true)
), p AS (
  SELECT DISTINCT prompt_id FROM prompts
  WHERE prompt_id IS NOT NULL AND prompt_text IS NOT NULL AND category IS NOT NULL
    AND coalesce(length(category) <= 50, true) AND coalesce(length(difficulty_level) <= 20, true)
    AND coalesce(difficulty_level IN ('easy', 'medium', 'hard'), true)
), r AS (
  SELECT DISTINCT response_id FROM ai_responses
  WHERE response_id IS NOT NULL AND prompt_id IS NOT NULL AND model_id IS NOT NULL AND response_text IS NOT NULL
    AND prompt_id IN (SELECT prompt_id FROM p) AND model_id IN (SELECT model_id FROM m)
), v AS (
  SELECT DISTINCT evaluator_id FROM evaluators
  WHERE evaluator_id IS NOT NULL AND evaluator_name IS NOT NULL AND coalesce(length(evaluator_name) <= 100, true)
    AND coalesce(length(evaluator_type) <= 20, true) AND coalesce(length(expertise_area) <= 100, true)
    AND coalesce(evaluator_type IN ('human', 'expert', 'llm_judge'), true)
), c0 AS (
  SELECT DISTINCT criteria_id, criteria_name FROM evaluation_criteria
  WHERE criteria_id IS NOT NULL AND criteria_name IS NOT NULL AND coalesce(length(criteria_name) <= 50, true)
), c AS (
  SELECT min(criteria_id) AS criteria_id FROM c0 GROUP BY criteria_name
), e AS (
  SELECT DISTINCT response_id, evaluator_id, criteria_id FROM evaluations
  WHERE evaluation_id IS NOT NULL AND response_id IS NOT NULL AND evaluator_id IS NOT NULL AND criteria_id IS NOT NULL
    AND coalesce(score BETWEEN 1 AND 10, true)
    AND response_id IN (SELECT response_id FROM r) AND evaluator_id IN (SELECT evaluator_id FROM v)
    AND criteria_id IN (SELECT criteria_id FROM c)
), a AS (
  SELECT 'llm_models' AS table_name, (SELECT count(*) FROM llm_models) AS rows_read, (SELECT count(*) FROM m) AS rows_accepted
  UNION ALL SELECT 'prompts', (SELECT count(*) FROM prompts), (SELECT count(*) FROM p)
  UNION ALL SELECT 'ai_responses', (SELECT count(*) FROM ai_responses), (SELECT count(*) FROM r)
  UNION ALL SELECT 'evaluators', (SELECT count(*) FROM evaluators), (SELECT count(*) FROM v)
  UNION ALL SELECT 'evaluation_criteria', (SELECT count(*) FROM evaluation_criteria), (SELECT count(*) FROM c)
  UNION ALL SELECT 'evaluations', (SELECT count(*) FROM evaluations), (SELECT count(*) FROM e)
)
SELECT table_name, rows_read, rows_accepted, rows_read - rows_accepted AS rows_rejected FROM a
