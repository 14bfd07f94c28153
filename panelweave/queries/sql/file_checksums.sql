WITH contents AS (
    SELECT wave, file_role,
           CASE WHEN header_line = '' AND count(line_id) = 0 THEN ''
                ELSE concat(header_line, chr(10),
                            string_agg(line_text || chr(10), '' ORDER BY line_id)) END AS content
    FROM source_files LEFT JOIN source_lines USING (file_id)
    GROUP BY wave, file_role, header_line
)
SELECT wave, file_role, folder, file_prefix || wave || '_' || file_role || '.csv' AS file_name,
       field_sep, coalesce(sha256(content), 'file-not-found') AS sha256, strlen(content) AS n_bytes
FROM (SELECT *, unnest(['f', 'fk', 'h', 'hk']) AS file_role FROM wave_catalog)
LEFT JOIN contents USING (wave, file_role)
