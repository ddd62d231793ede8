WITH ranked AS (
    SELECT *, row_number() OVER (feature_rows ORDER BY value NULLS LAST, account_id) AS rank_no,
           count(value) OVER feature_rows AS total, count(DISTINCT value) OVER feature_rows AS different
    FROM {{credit_values}}
    WHERE feature <> 'default_next_month'
    WINDOW feature_rows AS (PARTITION BY feature_no)
)
SELECT account_id,
       list(CASE WHEN value IS NULL THEN NULL
                 WHEN different <= 5 THEN trunc(value)
                 ELSE greatest(0, ceil(5 * (rank_no - 1) / (total - 1)) - 1) END::BIGINT ORDER BY feature_no) AS bins
FROM ranked
GROUP BY account_id
