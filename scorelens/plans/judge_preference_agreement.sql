-- Every pair of answers to a prompt, as a judge and as people score them.
WITH s AS (
  SELECT e.response_id, r.prompt_id, e.criteria_id, CASE WHEN v.evaluator_type = 'llm_judge' THEN v.evaluator_id END AS judge,
         sum((e.score * 10)::BIGINT)::DOUBLE / count(*) AS x
  FROM evaluations e JOIN ai_responses r USING (response_id) JOIN evaluators v USING (evaluator_id)
  WHERE e.score IS NOT NULL AND v.evaluator_type IN ('llm_judge', 'human', 'expert')
  GROUP BY ALL
), b AS (
  SELECT j.response_id, j.prompt_id, j.criteria_id, j.judge, j.x, p.x AS people
  FROM s j JOIN s p ON j.response_id = p.response_id AND j.criteria_id = p.criteria_id
  WHERE j.judge IS NOT NULL AND p.judge IS NULL
), g AS (
  SELECT a.judge AS evaluator_id, a.criteria_id, count(*) AS num_pairs,
         count(*) FILTER (a.x > b.x) AS num_agree, count(*) FILTER (a.x = b.x) AS num_ties
  FROM b a JOIN b ON a.judge = b.judge AND a.criteria_id = b.criteria_id AND a.prompt_id = b.prompt_id AND a.people > b.people
  GROUP BY ALL
)
SELECT *, (num_agree + num_ties / 2) / num_pairs AS agreement FROM g
