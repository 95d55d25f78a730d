-- Responses without any evaluation row.
SELECT response_id, model_id, prompt_id FROM ai_responses r
WHERE NOT EXISTS (SELECT 1 FROM evaluations e WHERE e.response_id = r.response_id)
