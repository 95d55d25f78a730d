-- The leaderboard ranked again without each evaluator.
WITH j AS (
  SELECT e.evaluator_id, m.model_name, (e.score * 10)::BIGINT AS s
  FROM evaluations e JOIN ai_responses r USING (response_id) JOIN llm_models m USING (model_id) WHERE e.score IS NOT NULL
), old AS (
  SELECT model_name, sum(s)::DOUBLE / count(*) AS x, rank() OVER (ORDER BY sum(s)::DOUBLE / count(*) DESC) AS place FROM j GROUP BY model_name
), v AS (
  SELECT evaluator_id, count(*) AS num_scores FROM j GROUP BY evaluator_id
), new AS (
  SELECT v.evaluator_id, j.model_name, sum(s)::DOUBLE / count(*) AS x,
         rank() OVER (PARTITION BY v.evaluator_id ORDER BY sum(s)::DOUBLE / count(*) DESC) AS place
  FROM v JOIN j ON j.evaluator_id <> v.evaluator_id GROUP BY v.evaluator_id, j.model_name
)
SELECT v.evaluator_id, v.num_scores, max(abs(new.x - old.x)) / 10 AS max_change,
       count(*) FILTER (new.place IS DISTINCT FROM old.place) AS num_moved,
       bool_or((old.place = 1) <> coalesce(new.place = 1, false)) AS is_leader_changed
FROM v CROSS JOIN old LEFT JOIN new ON new.evaluator_id = v.evaluator_id AND new.model_name = old.model_name
GROUP BY v.evaluator_id, v.num_scores
