-- The usable log entries of binary classifiers.
SELECT * FROM eval_log WHERE actual IN (0, 1) AND probability BETWEEN 0 AND 1
