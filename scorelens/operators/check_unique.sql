-- Rows whose unique key value occurs in more than one row.
SELECT DISTINCT * FROM (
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
