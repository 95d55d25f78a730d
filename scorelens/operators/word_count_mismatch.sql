-- Responses whose recorded word count differs from the whitespace word count of the trimmed text.
WITH c AS (
  SELECT response_id, word_count, len(regexp_split_to_array(trim(response_text, ' '), '[ \t\n\r\f\x0B]+'))::INTEGER AS computed_count
  FROM ai_responses WHERE response_text IS NOT NULL AND word_count IS NOT NULL
)
SELECT * FROM c WHERE word_count <> computed_count
