WITH means AS (
    SELECT r.model_id, r.prompt_id, avg(e.score) AS mean
    FROM evaluations e JOIN ai_responses r ON r.response_id = e.response_id
    WHERE e.score IS NOT NULL
    GROUP BY r.model_id, r.prompt_id
), versions AS (
    SELECT DISTINCT model_name, model_id, release_date FROM llm_models
)
SELECT o.model_name, o.model_id AS old_model_id, n.model_id AS new_model_id, count(*) AS num_prompts,
       avg(b.mean - a.mean) AS mean_change, stddev_samp(b.mean - a.mean) / sqrt(count(*)) AS std_error
FROM versions o
JOIN versions n ON n.model_name = o.model_name AND o.release_date < n.release_date
JOIN means a ON a.model_id = o.model_id
JOIN means b ON b.model_id = n.model_id AND b.prompt_id = a.prompt_id
GROUP BY o.model_name, o.model_id, n.model_id
