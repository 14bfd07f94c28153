-- uses: role_cells, accepted_lines, current_roster, current_answers, current_homes, register
WITH records AS (
    SELECT 'fk' AS file_role, 'person_roster' AS table_name, wave, individual_id AS id, survey_year,
           record_id
    FROM current_roster
    UNION ALL
    SELECT 'f', 'person_survey', wave, individual_id, survey_year, record_id FROM current_answers
    UNION ALL
    SELECT 'h', 'household_survey', wave, household_id, survey_year, record_id FROM current_homes
    UNION ALL
    SELECT 'hk', 'household_register', wave, household_id, survey_year, max(record_id)
    FROM register GROUP BY ALL
), reissued AS (
    SELECT file_role, wave, if(file_role LIKE 'f%', individual_id, household_id) AS id, survey_year,
           arg_max(filled, line_id) AS filled
    FROM accepted_lines GROUP BY ALL
), cells AS (
    SELECT DISTINCT file_role, wave, record_id, variable_code,
           if(declared_type IS NULL, if(is_missing, NULL, cell), (number + 0)::VARCHAR) AS before,
           if(declared_type IS NULL, filled[variable_code],
              (try_cast(filled[variable_code] AS DOUBLE) + 0)::VARCHAR) AS after
    FROM records
    JOIN reissued USING (file_role, wave, id, survey_year)
    JOIN role_cells USING (table_name, record_id, wave)
    WHERE variable_code NOT IN (file_role[1] || 'kimlik', rpad(file_role, 2, 'b') || '010')
)
SELECT file_role, wave, variable_code, count(*) AS n_compared,
       count(*) FILTER (before <> after) AS n_changed,
       count(*) FILTER (before IS NULL AND after IS NOT NULL) AS n_filled,
       count(*) FILTER (before IS NOT NULL AND after IS NULL) AS n_blanked
FROM cells GROUP BY ALL
