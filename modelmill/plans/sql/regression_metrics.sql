SELECT run_id, epoch_no, split_name, count(*) AS row_count, avg(miss * miss) AS mse, sqrt(mse) AS rmse,
       avg(abs(miss)) AS mae, 1 - mse / nullif(var_pop(actual), 0) AS r2
FROM {{regression_entries}}
GROUP BY run_id, epoch_no, split_name
