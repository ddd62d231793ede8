SELECT run_id, split_name, make_timestamp(epoch_us(logged_at))::DATE AS log_day, count(*) AS entry_count,
       avg(miss * miss) AS mse, avg(abs(miss)) AS mae
FROM (SELECT DISTINCT ON (entry_id) * FROM {{regression_entries}})
GROUP BY ALL
