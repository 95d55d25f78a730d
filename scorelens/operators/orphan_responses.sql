-- Responses whose prompt does not exist.
SELECT response_id FROM ai_responses r WHERE NOT EXISTS (SELECT 1 FROM prompts p WHERE p.prompt_id = r.prompt_id)
