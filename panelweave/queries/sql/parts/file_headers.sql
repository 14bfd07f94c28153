WITH headers AS (
    SELECT *, regexp_replace(header_line, '^\x{FEFF}', '') || field_sep AS closed
    FROM source_files JOIN wave_catalog USING (wave)
), split AS (
    SELECT *, CASE field_sep WHEN ',' THEN regexp_extract_all(closed, '("([^"]|"")*"|[^",]*),')
              ELSE regexp_extract_all(closed, '("([^"]|"")*"|[^";]*);') END AS fields
    FROM headers
)
SELECT file_id, wave, file_role, field_sep,
       CASE WHEN closed = field_sep OR array_to_string(fields, '') <> closed THEN []
            ELSE [CASE WHEN f[1] = '"' THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END
                  FOR f IN fields] END AS names
FROM split
