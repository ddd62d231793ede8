WITH headers AS (
    SELECT file_name, regexp_extract_all(header || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells
    FROM (SELECT file_name, arg_min(line_text, line_id) AS header FROM credit_lines GROUP BY file_name)
),
names AS (
    SELECT file_name, (place - 1)::INT AS cell_no,
           if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell) AS header_name
    FROM headers, unnest(cells) WITH ORDINALITY AS entries(cell, place)
)
SELECT file_name, cell_no, header_name,
       if(cell_no = min(cell_no) OVER (PARTITION BY file_name, feature), feature, NULL) AS column_name
FROM names LEFT JOIN {{credit_spellings}} ON list_contains(accepted, header_name)
