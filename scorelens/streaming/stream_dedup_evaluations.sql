-- Each evaluation id once.
SELECT DISTINCT * FROM evaluations
