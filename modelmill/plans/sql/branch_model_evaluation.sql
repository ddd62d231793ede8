WITH scored AS (
    SELECT branch_id, default_next_month AS actual, prediction, least(1 - 1e-12, greatest(1e-12, probability)) AS p
    FROM credit_accounts JOIN {{credit_score}} USING (account_id)
    WHERE probability IS NOT NULL AND default_next_month IN (0, 1)
)
SELECT branch_id, count(*) AS row_count, avg((actual = prediction)::INT) AS accuracy,
       coalesce(2 * sum(actual * prediction) / nullif(sum(actual + prediction), 0), 0) AS f1_score,
       avg(-ln(if(actual = 1, p, 1 - p))) AS log_loss
FROM scored
GROUP BY branch_id
