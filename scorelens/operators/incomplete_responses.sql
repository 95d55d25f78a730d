-- Responses missing text, word count or latency.
SELECT response_id, prompt_id, model_id FROM ai_responses
WHERE response_text IS NULL OR word_count IS NULL OR latency_ms IS NULL
