-- Non-null foreign keys without a parent.
SELECT DISTINCT * FROM (
  SELECT 'ai_responses' AS table_name, 'fk:prompt_id' AS rule, response_id::BIGINT AS row_id FROM ai_responses r
    WHERE prompt_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM prompts p WHERE p.prompt_id = r.prompt_id)
  UNION ALL SELECT 'ai_responses', 'fk:model_id', response_id FROM ai_responses r
    WHERE model_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM llm_models m WHERE m.model_id = r.model_id)
  UNION ALL SELECT 'evaluations', 'fk:response_id', evaluation_id FROM evaluations e
    WHERE response_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ai_responses r WHERE r.response_id = e.response_id)
  UNION ALL SELECT 'evaluations', 'fk:evaluator_id', evaluation_id FROM evaluations e
    WHERE evaluator_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM evaluators v WHERE v.evaluator_id = e.evaluator_id)
  UNION ALL SELECT 'evaluations', 'fk:criteria_id', evaluation_id FROM evaluations e
    WHERE criteria_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM evaluation_criteria c WHERE c.criteria_id = e.criteria_id)
)
