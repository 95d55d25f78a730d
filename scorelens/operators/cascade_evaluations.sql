-- Evaluations without the scores of responses to duplicate prompts.
WITH d AS (
  SELECT prompt_id FROM prompts p
  WHERE EXISTS (SELECT 1 FROM prompts q WHERE q.prompt_text = p.prompt_text AND q.prompt_id < p.prompt_id)
)
SELECT * FROM evaluations
WHERE response_id NOT IN (SELECT response_id FROM ai_responses WHERE prompt_id IN (SELECT prompt_id FROM d))
