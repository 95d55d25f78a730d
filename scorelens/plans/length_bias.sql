WITH scored AS (
    SELECT r.prompt_id, e.criteria_id, v.evaluator_type, e.score::DOUBLE AS score,
           coalesce(r.word_count, len(regexp_split_to_array(trim(r.response_text, ' '), '[ \t\n\r\f\x0B]+'))) AS words
    FROM evaluations e
    JOIN ai_responses r ON r.response_id = e.response_id
    JOIN evaluators v ON v.evaluator_id = e.evaluator_id
    WHERE e.score IS NOT NULL
), centred AS (
    SELECT evaluator_type, words - avg(words) OVER g AS w, score - avg(score) OVER g AS s,
           min(words) OVER g < max(words) OVER g AS varies
    FROM scored
    WHERE words IS NOT NULL
    WINDOW g AS (PARTITION BY prompt_id, criteria_id, evaluator_type)
)
SELECT evaluator_type, count(*) AS num_scores, 100 * sum(w * s) / sum(w * w) AS points_per_100_words
FROM centred
WHERE varies
GROUP BY evaluator_type
