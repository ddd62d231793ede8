WITH sources AS (
    SELECT 'wine' AS source_name, ';' AS mark, line_id, file_name, line_text FROM wine_lines
    UNION ALL
    SELECT 'credit', ',', line_id, file_name, line_text FROM credit_lines
),
lines AS (
    SELECT *,
           line_id = min(line_id) OVER (PARTITION BY source_name, file_name) AS is_header,
           list_transform(
               regexp_extract_all(line_text || mark,
                   replace(if(is_header, '("(?:[^"]|"")*"|[^;]*);', '((?:"[^"]*"|[^";])*);'), ';', mark), 1),
               lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
           ) AS cells
    FROM sources
),
headers AS (SELECT source_name, file_name, line_id, line_text AS header_text, cells AS names FROM lines WHERE is_header),
found AS (
    SELECT source_name, column_name, count(DISTINCT file_name) AS file_count,
           (row_number() OVER (PARTITION BY source_name ORDER BY min([line_id, place])) - 1)::INT AS column_no
    FROM headers, unnest(names) WITH ORDINALITY AS entries(column_name, place)
    WHERE trim(column_name, ' ') <> '' AND NOT starts_with(column_name, 'Unnamed')
    GROUP BY source_name, column_name
),
accepted AS (
    SELECT source_name, names, cells
    FROM lines JOIN headers USING (source_name, file_name)
    WHERE trim(line_text, ' ') <> '' AND line_text <> header_text
      AND len(regexp_extract_all(line_text, '"')) % 2 = 0 AND len(cells) <= len(names)
),
judged AS (
    SELECT found.*, cells IS NOT NULL AS is_row,
           coalesce(trim(cells[list_position(names, column_name)], ' '), '') AS cell,
           cell IN ('', 'NA', 'NaN', 'n/a', 'null') AS is_missing,
           if(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) AS number
    FROM found LEFT JOIN accepted USING (source_name)
)
SELECT source_name, column_name, column_no,
       if(bool_or(NOT is_missing AND number IS NULL), 'string', 'double') AS column_type,
       file_count,
       count(*) FILTER (is_row AND is_missing) AS missing_count,
       count(number) AS number_count,
       count(*) FILTER (NOT is_missing AND number IS NULL) AS text_count,
       min(number) AS min_value,
       max(number) AS max_value
FROM judged
GROUP BY source_name, column_name, column_no, file_count
