WITH margins AS (
    SELECT run_id, epoch_no, split_name, digit,
           count(*) FILTER (actual = digit) AS support,
           count(*) FILTER (prediction = digit) AS predicted,
           count(*) FILTER (actual = digit AND prediction = digit) AS hits
    FROM (SELECT *, unnest(list_distinct([actual, prediction])) AS digit FROM {{digit_entries}})
    GROUP BY ALL
),
classes AS (
    SELECT *,
           coalesce(hits / nullif(predicted, 0), 0) AS precision_score,
           coalesce(hits / nullif(support, 0), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
    FROM margins
)
SELECT run_id, epoch_no, split_name, digit::VARCHAR AS line_name, precision_score, recall_score, f1_score, support
FROM classes
UNION ALL
SELECT run_id, epoch_no, split_name, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes
GROUP BY run_id, epoch_no, split_name
UNION ALL
SELECT run_id, epoch_no, split_name, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
       sum(support)::BIGINT
FROM classes
GROUP BY run_id, epoch_no, split_name
UNION ALL
SELECT run_id, epoch_no, split_name, 'weighted avg', sum(precision_score * support) / sum(support),
       sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM classes
GROUP BY run_id, epoch_no, split_name
