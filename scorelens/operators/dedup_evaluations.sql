-- One row per (response, evaluator, criterion): the lowest evaluation id, copies collapsed.
SELECT DISTINCT e.* FROM evaluations e
WHERE e.evaluation_id = (SELECT min(f.evaluation_id) FROM evaluations f
                         WHERE f.response_id = e.response_id AND f.evaluator_id = e.evaluator_id AND f.criteria_id = e.criteria_id)
