SELECT file_name,
       count(parsed.line_id) AS rows_read,
       count(parsed.line_id) - count(firsts.line_id) AS repeated_rows,
       count(firsts.line_id) - count(clean.line_id) AS incomplete_rows,
       count(clean.line_id) AS kept_rows,
       count(*) FILTER (
           clean.sex <> parsed.sex OR clean.education <> parsed.education OR clean.marriage <> parsed.marriage
       ) AS repaired_rows
FROM credit_lines AS source
LEFT JOIN {{credit_files_read}} AS parsed ON parsed.line_id = source.line_id
LEFT JOIN {{credit_first_rows}} AS firsts ON firsts.line_id = source.line_id
LEFT JOIN {{credit_export_clean}} AS clean ON clean.line_id = source.line_id
GROUP BY file_name
