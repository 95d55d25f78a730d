-- Response texts without leading and trailing U+0020 spaces.
SELECT response_id, prompt_id, model_id, trim(response_text, ' ') AS response_text, word_count, latency_ms, generated_at
FROM ai_responses
