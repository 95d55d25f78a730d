-- Prompts keeping the lowest id of each exact text.
SELECT * FROM prompts p
WHERE NOT EXISTS (SELECT 1 FROM prompts q WHERE q.prompt_text = p.prompt_text AND q.prompt_id < p.prompt_id)
