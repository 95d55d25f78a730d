-- Null word counts filled with the whitespace word count of the trimmed text.
SELECT response_id, prompt_id, model_id, response_text,
       coalesce(word_count, len(regexp_split_to_array(trim(response_text, ' '), '[ \t\n\r\f\x0B]+')))::INTEGER AS word_count,
       latency_ms, generated_at
FROM ai_responses
