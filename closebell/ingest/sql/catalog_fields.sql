-- The fields of each well-formed data line of the relation csv_lines, as a list.
SELECT list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
           lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
       ) AS fields
FROM csv_lines
WHERE line_no <> 1
  AND regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+')
