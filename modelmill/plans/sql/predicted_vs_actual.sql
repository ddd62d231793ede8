WITH last_tests AS (
    SELECT * FROM {{regression_entries}}
    WHERE split_name = 'test'
    QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY run_id)
),
axes AS (
    SELECT run_id, min(least(actual, estimate)) AS axis_min, max(greatest(actual, estimate)) AS axis_max
    FROM last_tests
    GROUP BY run_id
)
SELECT run_id, actual, floor(4 * estimate) / 4 + 0 AS bin_start, count(*) AS row_count, axis_min, axis_max
FROM last_tests JOIN axes USING (run_id)
GROUP BY ALL
