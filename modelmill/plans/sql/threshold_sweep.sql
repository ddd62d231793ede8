WITH counts AS (
    SELECT run_id, epoch_no, threshold_pct,
           count(*) FILTER (probability >= threshold_pct / 100) AS positives,
           count(*) FILTER (probability >= threshold_pct / 100 AND actual = 1) AS tp,
           sum(actual) AS ones
    FROM (SELECT *, unnest(range(0, 101, 5))::INT AS threshold_pct FROM {{binary_entries}})
    WHERE split_name = 'test'
    GROUP BY ALL
)
SELECT * EXCLUDE (ones),
       coalesce(tp / nullif(positives, 0), 0) AS precision_score,
       coalesce(tp / nullif(ones, 0), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
FROM counts
