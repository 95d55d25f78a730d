-- Every finding of the key, required-column, domain, length and foreign-key audits.
SELECT DISTINCT * FROM (
SELECT * FROM (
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
UNION ALL
SELECT * FROM (
  SELECT 'llm_models' AS table_name, 'unique:model_id' AS rule, model_id::BIGINT AS row_id FROM llm_models
    WHERE model_id IN (SELECT model_id FROM llm_models GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'prompts', 'unique:prompt_id', prompt_id FROM prompts
    WHERE prompt_id IN (SELECT prompt_id FROM prompts GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'ai_responses', 'unique:response_id', response_id FROM ai_responses
    WHERE response_id IN (SELECT response_id FROM ai_responses GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'evaluators', 'unique:evaluator_id', evaluator_id FROM evaluators
    WHERE evaluator_id IN (SELECT evaluator_id FROM evaluators GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'evaluation_criteria', 'unique:criteria_id', criteria_id FROM evaluation_criteria
    WHERE criteria_id IN (SELECT criteria_id FROM evaluation_criteria GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'evaluation_criteria', 'unique:criteria_name', criteria_id FROM evaluation_criteria
    WHERE criteria_name IN (SELECT criteria_name FROM evaluation_criteria GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'evaluations', 'unique:evaluation_id', evaluation_id FROM evaluations
    WHERE evaluation_id IN (SELECT evaluation_id FROM evaluations GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'evaluations', 'unique:response_id,evaluator_id,criteria_id', e.evaluation_id FROM evaluations e
    JOIN (SELECT response_id, evaluator_id, criteria_id FROM evaluations GROUP BY 1, 2, 3 HAVING count(*) > 1) k
    USING (response_id, evaluator_id, criteria_id)
)
UNION ALL
SELECT * FROM (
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
UNION ALL
SELECT * FROM (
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
)
