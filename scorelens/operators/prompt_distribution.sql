-- Prompts per stored category and difficulty level.
SELECT category, difficulty_level, count(*) AS num_prompts FROM prompts GROUP BY 1, 2
