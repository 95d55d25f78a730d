-- Cleaned scores in total and by every subset of four dimensions.
WITH d AS (
  SELECT prompt_id FROM prompts p
  WHERE EXISTS (SELECT 1 FROM prompts q WHERE q.prompt_text = p.prompt_text AND q.prompt_id < p.prompt_id)
), j AS (
  SELECT m.model_name, lower(trim(p.category, ' ')) AS category, c.criteria_name, v.evaluator_type, e.score
  FROM evaluations e
  JOIN ai_responses r ON e.response_id = r.response_id
  JOIN llm_models m ON r.model_id = m.model_id
  JOIN prompts p ON r.prompt_id = p.prompt_id
  JOIN evaluation_criteria c ON e.criteria_id = c.criteria_id
  JOIN evaluators v ON e.evaluator_id = v.evaluator_id
  WHERE r.prompt_id NOT IN (SELECT prompt_id FROM d)
), g AS (
  SELECT concat_ws('+', CASE WHEN grouping(model_name) = 0 THEN 'model_name' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                   CASE WHEN grouping(criteria_name) = 0 THEN 'criteria_name' END,
                   CASE WHEN grouping(evaluator_type) = 0 THEN 'evaluator_type' END) AS level,
         model_name, category, criteria_name, evaluator_type,
         sum((score * 10)::BIGINT)::BIGINT AS s, count(score) AS n, count(*) AS num_evaluations
  FROM j GROUP BY CUBE (model_name, category, criteria_name, evaluator_type)
)
SELECT CASE WHEN level = '' THEN 'all' ELSE level END AS level, model_name, category, criteria_name, evaluator_type, num_evaluations,
       CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_score
FROM g
