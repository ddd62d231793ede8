WITH lines AS (
    SELECT *,
           line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
           len(regexp_extract_all(line_text, '"')) % 2 = 0 AS quotes_close,
           list_transform(
               regexp_extract_all(line_text || ';',
                   if(NOT is_header, '((?:"[^"]*"|[^";])*);', '("(?:[^"]|"")*"|[^;]*);'), 1),
               lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
           ) AS cells
    FROM wine_lines
),
headers AS (SELECT file_name, line_text AS header_text, cells AS names FROM lines WHERE is_header),
picked AS (
    SELECT line_id, if(file_name LIKE '%-red.csv', 0, 1) AS color, feature,
           trim(cells[list_position(names, header_name)], ' ') AS cell
    FROM lines JOIN headers USING (file_name) JOIN {{wine_column_names}} ON feature <> 'color'
    WHERE NOT is_header AND trim(line_text, ' ') <> '' AND line_text <> header_text
      AND quotes_close AND len(cells) <= len(names)
      AND (file_name LIKE '%-red.csv' OR file_name LIKE '%-white.csv')
),
numbers AS (
    SELECT *, if(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
                 try_cast(cell AS DOUBLE), NULL) AS number
    FROM picked
)
SELECT * EXCLUDE (color), color
FROM (SELECT line_id, color, feature, if(isfinite(number), number, NULL) AS value FROM numbers)
PIVOT (max(value) FOR feature IN (
    'fixed_acidity', 'volatile_acidity', 'citric_acid', 'residual_sugar', 'chlorides', 'free_sulfur_dioxide',
    'total_sulfur_dioxide', 'density', 'ph', 'sulphates', 'alcohol', 'quality'
))
