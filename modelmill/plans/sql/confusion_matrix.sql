WITH entries AS (SELECT * FROM {{digit_entries}}),
cells AS (
    SELECT run_id, epoch_no, split_name, (cell // 10)::INT AS actual, (cell % 10)::INT AS prediction
    FROM (SELECT *, unnest(range(100)) AS cell FROM (SELECT DISTINCT run_id, epoch_no, split_name FROM entries))
)
SELECT run_id, epoch_no, split_name, actual, prediction, count(entry_id) AS row_count
FROM cells LEFT JOIN entries USING (run_id, epoch_no, split_name, actual, prediction)
GROUP BY ALL
