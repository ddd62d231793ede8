SELECT run_id, epoch_no, split_name, count(*) AS row_count, avg(-ln(if(actual = 1, p, 1 - p))) AS log_loss
FROM (SELECT *, least(1 - 1e-12, greatest(1e-12, probability)) AS p FROM {{binary_entries}})
GROUP BY ALL
