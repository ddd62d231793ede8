WITH lines AS (
    SELECT *,
           line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
           len(regexp_extract_all(line_text, '"')) % 2 = 0 AS quotes_close,
           list_transform(
               regexp_extract_all(line_text || ',',
                   if(NOT is_header, '((?:"[^"]*"|[^",])*),', '("(?:[^"]|"")*"|[^,]*),'), 1),
               lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
           ) AS cells
    FROM credit_lines
),
headers AS (SELECT file_name, line_text AS header_text, cells AS names FROM lines WHERE is_header),
places AS (
    SELECT file_name, len(names) AS width, feature,
           list_position(list_transform(names, lambda name: list_contains(accepted, name)), true) AS place
    FROM headers, {{credit_spellings}}
),
picked AS (
    SELECT line_id, feature, trim(cells[place], ' ') AS cell
    FROM lines JOIN places USING (file_name)
    WHERE NOT is_header AND trim(line_text, ' ') <> '' AND quotes_close AND len(cells) <= width
      AND NOT list_has_any(list_transform(cells, lambda one: lower(one)), ['limit_bal', 'default payment next month'])
),
numbers AS (
    SELECT *, if(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
                 try_cast(cell AS DOUBLE), NULL) AS number
    FROM picked
)
SELECT *
FROM (SELECT line_id, feature, if(isfinite(number), number, NULL) AS value FROM numbers)
PIVOT (max(value) FOR feature IN (
    'limit_bal', 'sex', 'education', 'marriage', 'age', 'pay_0', 'pay_2', 'pay_3', 'pay_4', 'pay_5', 'pay_6',
    'bill_amt1', 'bill_amt2', 'bill_amt3', 'bill_amt4', 'bill_amt5', 'bill_amt6', 'pay_amt1', 'pay_amt2',
    'pay_amt3', 'pay_amt4', 'pay_amt5', 'pay_amt6', 'default_next_month'
))
