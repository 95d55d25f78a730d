-- Non-null scores outside 1 to 10.
SELECT * FROM evaluations WHERE score < 1 OR score > 10
