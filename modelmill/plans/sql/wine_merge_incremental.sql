SELECT min(line_id) AS line_id, * EXCLUDE (line_id), count(*) AS copies
FROM {{wine_files_read}}
GROUP BY ALL
