WITH counts AS (
    SELECT run_id, epoch_no, split_name,
           count(*) FILTER (actual = 0 AND probability < 0.5) AS tn,
           count(*) FILTER (actual = 0 AND probability >= 0.5) AS fp,
           count(*) FILTER (actual = 1 AND probability < 0.5) AS fn,
           count(*) FILTER (actual = 1 AND probability >= 0.5) AS tp
    FROM {{binary_entries}}
    GROUP BY ALL
)
SELECT *, (tp + tn) / (tn + fp + fn + tp) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
FROM counts
