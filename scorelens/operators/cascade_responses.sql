-- Responses without those to duplicate prompts.
WITH d AS (
  SELECT prompt_id FROM prompts p
  WHERE EXISTS (SELECT 1 FROM prompts q WHERE q.prompt_text = p.prompt_text AND q.prompt_id < p.prompt_id)
)
SELECT * FROM ai_responses WHERE prompt_id NOT IN (SELECT prompt_id FROM d)
