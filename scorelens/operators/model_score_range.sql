-- Lowest and highest stored score per model name.
SELECT m.model_name, min(e.score) AS min_score, max(e.score) AS max_score
FROM evaluations e
JOIN ai_responses r ON e.response_id = r.response_id
JOIN llm_models m ON r.model_id = m.model_id
GROUP BY m.model_name
