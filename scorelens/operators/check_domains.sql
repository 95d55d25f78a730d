-- Non-null values outside their domains, and texts longer than declared.
SELECT DISTINCT * FROM (
  SELECT 'prompts' AS table_name, 'domain:difficulty_level' AS rule, prompt_id::BIGINT AS row_id FROM prompts
    WHERE difficulty_level NOT IN ('easy', 'medium', 'hard')
  UNION ALL SELECT 'evaluators', 'domain:evaluator_type', evaluator_id FROM evaluators
    WHERE evaluator_type NOT IN ('human', 'expert', 'llm_judge')
  UNION ALL SELECT 'evaluations', 'domain:score', evaluation_id FROM evaluations WHERE score < 1 OR score > 10
  UNION ALL SELECT 'llm_models', 'length:model_name', model_id FROM llm_models WHERE length(model_name) > 100
  UNION ALL SELECT 'llm_models', 'length:provider', model_id FROM llm_models WHERE length(provider) > 100
  UNION ALL SELECT 'llm_models', 'length:version', model_id FROM llm_models WHERE length(version) > 50
  UNION ALL SELECT 'prompts', 'length:category', prompt_id FROM prompts WHERE length(category) > 50
  UNION ALL SELECT 'prompts', 'length:difficulty_level', prompt_id FROM prompts WHERE length(difficulty_level) > 20
  UNION ALL SELECT 'evaluators', 'length:evaluator_name', evaluator_id FROM evaluators WHERE length(evaluator_name) > 100
  UNION ALL SELECT 'evaluators', 'length:evaluator_type', evaluator_id FROM evaluators WHERE length(evaluator_type) > 20
  UNION ALL SELECT 'evaluators', 'length:expertise_area', evaluator_id FROM evaluators WHERE length(expertise_area) > 100
  UNION ALL SELECT 'evaluation_criteria', 'length:criteria_name', criteria_id FROM evaluation_criteria WHERE length(criteria_name) > 50
)
