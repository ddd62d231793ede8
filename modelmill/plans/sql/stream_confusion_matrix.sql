SELECT run_id, epoch_no, split_name, actual, prediction, count(DISTINCT entry_id) AS entry_count
FROM {{digit_entries}}
GROUP BY ALL
