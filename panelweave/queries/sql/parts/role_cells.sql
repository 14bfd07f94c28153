-- uses: declared_types
-- Every cell of the four role tables, with its `number` if it is a good one.
WITH cells AS (
    SELECT 'person_roster' AS table_name, * FROM person_roster UNPIVOT INCLUDE NULLS
        (cell FOR variable_code IN (COLUMNS(* EXCLUDE (record_id, wave, sent_at))))
    UNION ALL BY NAME
    SELECT 'person_survey' AS table_name, * FROM person_survey UNPIVOT INCLUDE NULLS
        (cell FOR variable_code IN (COLUMNS(* EXCLUDE (record_id, wave, sent_at))))
    UNION ALL BY NAME
    SELECT 'household_survey' AS table_name, * FROM household_survey UNPIVOT INCLUDE NULLS
        (cell FOR variable_code IN (COLUMNS(* EXCLUDE (record_id, wave, sent_at))))
    UNION ALL BY NAME
    SELECT 'household_register' AS table_name, * FROM household_register UNPIVOT INCLUDE NULLS
        (cell FOR variable_code IN (COLUMNS(* EXCLUDE (record_id, wave, sent_at))))
)
SELECT cells.*, declared_type,
       cell IS NULL OR cell IN $missing AS is_missing,
       CASE WHEN declared_type LIKE '%int' THEN regexp_matches(cell, $whole)
            ELSE regexp_matches(cell, $decimal) END AS well_formed,
       CASE WHEN well_formed AND try_cast(cell AS DOUBLE) BETWEEN lowest AND highest
            THEN try_cast(cell AS DOUBLE) END AS number
FROM cells LEFT JOIN declared_types USING (variable_code)
