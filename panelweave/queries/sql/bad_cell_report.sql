-- uses: role_cells
SELECT DISTINCT table_name, record_id, variable_code, wave, cell AS cell_text, declared_type,
       CASE WHEN well_formed THEN 'out_of_range' ELSE 'malformed' END AS reason
FROM role_cells WHERE declared_type IS NOT NULL AND NOT is_missing AND number IS NULL
