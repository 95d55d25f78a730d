-- Batch rows with a (response, evaluator, criterion) absent from evaluations; lowest submission id per key.
WITH b AS (
  SELECT DISTINCT * FROM score_batches s
  WHERE NOT EXISTS (SELECT 1 FROM evaluations e WHERE e.response_id = s.response_id
                    AND e.evaluator_id = s.evaluator_id AND e.criteria_id = s.criteria_id)
)
SELECT response_id, evaluator_id, criteria_id, submission_id, score FROM b
WHERE submission_id = (SELECT min(c.submission_id) FROM b c WHERE c.response_id = b.response_id
                       AND c.evaluator_id = b.evaluator_id AND c.criteria_id = b.criteria_id)
