-- The usable log entries of digit classifiers.
SELECT *, (list_position(logits, list_max(logits)) - 1)::INT AS prediction
FROM eval_log
WHERE actual BETWEEN 0 AND 9 AND len(logits) = 10 AND len(list_filter(logits, lambda logit: isfinite(logit))) = 10
