-- Joined rows per model name and stored score value.
SELECT m.model_name, e.score, count(*) AS num_scores
FROM evaluations e
JOIN ai_responses r ON e.response_id = r.response_id
JOIN llm_models m ON r.model_id = m.model_id
GROUP BY 1, 2
