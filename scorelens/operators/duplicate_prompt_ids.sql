-- Every copy of an exact prompt text except the lowest id.
SELECT prompt_id FROM prompts p
WHERE EXISTS (SELECT 1 FROM prompts q WHERE q.prompt_text = p.prompt_text AND q.prompt_id < p.prompt_id)
