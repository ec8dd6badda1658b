SELECT row_number() OVER (ORDER BY line_no) AS source_order, regexp_replace(line, '[\r\n]', chr(9), 'g') AS line
FROM listen_lines
