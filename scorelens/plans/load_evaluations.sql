-- Every stored evaluations row with its declared types.
SELECT evaluation_id, response_id, evaluator_id, criteria_id, score, comments, evaluated_at FROM evaluations
