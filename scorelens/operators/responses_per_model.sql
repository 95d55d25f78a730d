-- Responses per model name, zero when none.
SELECT m.model_name, count(r.response_id) AS num_responses
FROM llm_models m LEFT JOIN ai_responses r ON r.model_id = m.model_id
GROUP BY m.model_name
