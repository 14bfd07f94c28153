-- uses: panel, declared_types, codebook_rename_map, variable_dictionary
WITH stored AS (
    SELECT variable_code, coalesce(declared_type, 'string') AS data_type, n_rows - n_filled AS n_null
    FROM (SELECT count(*) AS n_rows, count(individual_id) AS fkimlik, count(household_id) AS hkimlik,
                 count(survey_year) AS fb010, count(COLUMNS('^altorn|^[fh][a-z][0-9]'))
          FROM wide_rows)
    UNPIVOT (n_filled FOR variable_code IN (COLUMNS(* EXCLUDE (n_rows))))
    LEFT JOIN (SELECT variable_code AS declared, declared_type FROM declared_types)
        ON declared = regexp_replace(variable_code, '_[xy]$', '')
    UNION ALL SELECT 'wave', 'string', 0
    UNION ALL SELECT 'is_duplicate', 'boolean', 0
    UNION ALL SELECT 'max_panel_length', 'tinyint', count(*) - count(max_panel_length) FROM panel
), named AS (
    SELECT CASE WHEN usable THEN variable_name ELSE variable_code END AS column_name, stored.*
    FROM stored LEFT JOIN codebook_rename_map USING (variable_code)
)
SELECT column_name, data_type, variable_label, topic, source_code,
       coalesce(n_value_labels, 0) AS n_value_labels, (SELECT count(*) FROM panel) AS n_rows, n_null
FROM named LEFT JOIN variable_dictionary ON column_name IN (variable_name, source_code)
QUALIFY row_number() OVER (
    PARTITION BY column_name ORDER BY column_name = variable_name DESC, first_row_no DESC) = 1
