-- The usable log entries of regressors.
SELECT *, estimate - actual AS miss FROM eval_log WHERE actual IS NOT NULL AND isfinite(estimate)
