-- The first of each set of export rows with equal values.
SELECT min(line_id) AS line_id, * EXCLUDE (line_id)
FROM {{credit_files_read}}
GROUP BY ALL
