-- Distinct stored category values.
SELECT DISTINCT category FROM prompts
