-- Categories lower-cased after trimming U+0020 spaces.
SELECT prompt_id, prompt_text, lower(trim(category, ' ')) AS category, difficulty_level, created_at FROM prompts
