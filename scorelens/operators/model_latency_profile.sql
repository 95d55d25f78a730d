-- Latency summary per model name.
SELECT m.model_name, count(*) AS num_responses, count(*) - count(r.latency_ms) AS num_null_latency,
       avg(r.latency_ms::DOUBLE) AS avg_latency_ms, min(r.latency_ms) AS min_latency_ms, max(r.latency_ms) AS max_latency_ms
FROM ai_responses r JOIN llm_models m ON r.model_id = m.model_id
GROUP BY m.model_name
