WITH pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.feature_no < b.feature_no AS a_is_earlier,
           count(a.value + b.value) AS pair_count, nullif(corr(a.value, b.value), 'nan') AS correlation
    FROM {{credit_values}} AS a JOIN {{credit_values}} AS b USING (account_id)
    GROUP BY ALL
)
SELECT feature_b AS feature, max(abs(correlation)) FILTER (a_is_earlier) AS max_correlation,
       coalesce(max_correlation > 0.90, false) AS dropped
FROM pairs
WHERE feature_b <> 'default_next_month'
GROUP BY feature_b
