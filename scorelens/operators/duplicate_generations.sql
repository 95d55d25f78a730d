-- Prompt and model pairs with more than one response.
SELECT prompt_id, model_id, count(*) AS num_responses, min(response_id) AS first_response_id
FROM ai_responses GROUP BY 1, 2 HAVING count(*) > 1
