-- uses: role_cells, variable_dictionary
WITH entries AS (
    SELECT * FROM variable_dictionary
    QUALIFY first_row_no = max(first_row_no) OVER (PARTITION BY source_code) AND n_value_labels > 0
), counts AS (
    SELECT table_name, variable_code, wave, number::TINYINT AS answer, count(*) AS n_cells
    FROM role_cells WHERE declared_type = 'tinyint' AND number IS NOT NULL GROUP BY ALL
)
SELECT table_name, variable_code, wave, answer, variable_name,
       json_extract_string(codebook_json, '/value_labels/' || answer) AS value_label, n_cells,
       100 * n_cells / sum(n_cells) OVER (PARTITION BY table_name, variable_code, wave) AS pct
FROM counts JOIN entries ON source_code = variable_code
