-- Each file of the delivery, accepted only if none of its lines is invalid.
SELECT every_line.file_name,
    count(checked.line_id) AS data_lines,
    count(reason) AS invalid_lines,
    min(checked.line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
    invalid_lines = 0 AS accepted,
    CASE WHEN accepted THEN data_lines ELSE 0 END AS loaded_rows
FROM product_csv AS every_line LEFT JOIN checked_lines AS checked USING (line_id)
GROUP BY every_line.file_name
