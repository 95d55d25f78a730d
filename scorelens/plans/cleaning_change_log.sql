-- Rows that cleaning removes, and values that it changes in the others.
WITH d AS (
  SELECT prompt_id FROM prompts p WHERE EXISTS (SELECT 1 FROM prompts q WHERE q.prompt_text = p.prompt_text AND q.prompt_id < p.prompt_id)
), dr AS (
  SELECT response_id FROM ai_responses WHERE prompt_id IN (SELECT prompt_id FROM d)
), r AS (
  SELECT response_id, response_text, word_count, trim(response_text, ' ') AS trimmed FROM ai_responses
  WHERE response_id NOT IN (SELECT response_id FROM dr)
), w AS (
  SELECT *, coalesce(word_count, len(regexp_split_to_array(trimmed, '[ \t\n\r\f\x0B]+'))) AS filled FROM r
)
SELECT 'prompts' AS table_name, prompt_id AS row_id, 'removed' AS change, NULL AS column_name, NULL AS old_value, NULL AS new_value, 1 AS num_rows FROM d
UNION ALL SELECT 'ai_responses', response_id, 'removed', NULL, NULL, NULL, 1 FROM dr
UNION ALL SELECT 'evaluations', evaluation_id, 'removed', NULL, NULL, NULL, count(*) FROM evaluations
          WHERE response_id IN (SELECT response_id FROM dr) GROUP BY evaluation_id
UNION ALL SELECT 'prompts', prompt_id, 'changed', 'category', category, lower(trim(category, ' ')), 1 FROM prompts
          WHERE prompt_id NOT IN (SELECT prompt_id FROM d) AND category <> lower(trim(category, ' '))
UNION ALL SELECT 'ai_responses', response_id, 'changed', 'response_text', response_text, trimmed, 1 FROM w WHERE response_text <> trimmed
UNION ALL SELECT 'ai_responses', response_id, 'changed', 'word_count', word_count::VARCHAR, filled::VARCHAR, 1 FROM w WHERE word_count IS DISTINCT FROM filled
