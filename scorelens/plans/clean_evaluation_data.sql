-- Rows before and after removing duplicate prompts with their responses and scores.
WITH d AS (
  SELECT prompt_id FROM prompts p
  WHERE EXISTS (SELECT 1 FROM prompts q WHERE q.prompt_text = p.prompt_text AND q.prompt_id < p.prompt_id)
), dr AS (
  SELECT response_id FROM ai_responses WHERE prompt_id IN (SELECT prompt_id FROM d)
)
SELECT 'prompts' AS table_name, (SELECT count(*) FROM prompts) AS rows_before,
       (SELECT count(*) FROM prompts WHERE prompt_id NOT IN (SELECT prompt_id FROM d)) AS rows_after
UNION ALL
SELECT 'ai_responses', (SELECT count(*) FROM ai_responses),
       (SELECT count(*) FROM ai_responses WHERE prompt_id NOT IN (SELECT prompt_id FROM d))
UNION ALL
SELECT 'evaluations', (SELECT count(*) FROM evaluations),
       (SELECT count(*) FROM evaluations WHERE response_id NOT IN (SELECT response_id FROM dr))
