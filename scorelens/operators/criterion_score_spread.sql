-- Sample standard deviation of scores per criterion name.
SELECT c.criteria_name, round(stddev_samp(e.score::DOUBLE), 2) AS score_stddev
FROM evaluations e JOIN evaluation_criteria c ON e.criteria_id = c.criteria_id
GROUP BY c.criteria_name
