-- uses: file_headers
WITH split AS (
    SELECT *, line_text || field_sep AS closed,
           CASE field_sep WHEN ',' THEN regexp_extract_all(closed, '("([^"]|"")*"|[^",]*),')
                ELSE regexp_extract_all(closed, '("([^"]|"")*"|[^";]*);') END AS fields
    FROM source_lines JOIN file_headers USING (file_id)
    WHERE line_text <> ''
)
SELECT line_id, wave, file_role, line_text, names,
       [CASE WHEN f[1] = '"' THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END FOR f IN fields] cells,
       CASE WHEN array_to_string(fields, '') <> closed THEN 'broken_quoting'
            WHEN len(fields) > len(names) THEN 'too_many_fields' END AS fault
FROM split
