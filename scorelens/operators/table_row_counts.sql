-- Labelled row counts of four tables.
SELECT 'prompts' AS table_name, count(*) AS row_count FROM prompts
UNION ALL SELECT 'ai_responses', count(*) FROM ai_responses
UNION ALL SELECT 'evaluators', count(*) FROM evaluators
UNION ALL SELECT 'evaluations', count(*) FROM evaluations
