-- Prompt texts stored more than once.
SELECT prompt_text, count(*) AS num_copies FROM prompts GROUP BY prompt_text HAVING count(*) > 1
