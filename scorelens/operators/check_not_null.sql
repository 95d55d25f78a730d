-- Nulls in required columns and primary keys.
SELECT DISTINCT * FROM (
  SELECT 'llm_models' AS table_name, 'not_null:model_id' AS rule, model_id::BIGINT AS row_id FROM llm_models WHERE model_id IS NULL
  UNION ALL SELECT 'llm_models', 'not_null:model_name', model_id FROM llm_models WHERE model_name IS NULL
  UNION ALL SELECT 'prompts', 'not_null:prompt_id', prompt_id FROM prompts WHERE prompt_id IS NULL
  UNION ALL SELECT 'prompts', 'not_null:prompt_text', prompt_id FROM prompts WHERE prompt_text IS NULL
  UNION ALL SELECT 'prompts', 'not_null:category', prompt_id FROM prompts WHERE category IS NULL
  UNION ALL SELECT 'ai_responses', 'not_null:response_id', response_id FROM ai_responses WHERE response_id IS NULL
  UNION ALL SELECT 'ai_responses', 'not_null:prompt_id', response_id FROM ai_responses WHERE prompt_id IS NULL
  UNION ALL SELECT 'ai_responses', 'not_null:model_id', response_id FROM ai_responses WHERE model_id IS NULL
  UNION ALL SELECT 'ai_responses', 'not_null:response_text', response_id FROM ai_responses WHERE response_text IS NULL
  UNION ALL SELECT 'evaluators', 'not_null:evaluator_id', evaluator_id FROM evaluators WHERE evaluator_id IS NULL
  UNION ALL SELECT 'evaluators', 'not_null:evaluator_name', evaluator_id FROM evaluators WHERE evaluator_name IS NULL
  UNION ALL SELECT 'evaluation_criteria', 'not_null:criteria_id', criteria_id FROM evaluation_criteria WHERE criteria_id IS NULL
  UNION ALL SELECT 'evaluation_criteria', 'not_null:criteria_name', criteria_id FROM evaluation_criteria WHERE criteria_name IS NULL
  UNION ALL SELECT 'evaluations', 'not_null:evaluation_id', evaluation_id FROM evaluations WHERE evaluation_id IS NULL
  UNION ALL SELECT 'evaluations', 'not_null:response_id', evaluation_id FROM evaluations WHERE response_id IS NULL
  UNION ALL SELECT 'evaluations', 'not_null:evaluator_id', evaluation_id FROM evaluations WHERE evaluator_id IS NULL
  UNION ALL SELECT 'evaluations', 'not_null:criteria_id', evaluation_id FROM evaluations WHERE criteria_id IS NULL
)
