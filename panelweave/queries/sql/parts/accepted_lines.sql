-- uses: checked_lines
SELECT line_id, wave, file_role, filled, n_filled,
       filled['fkimlik'] AS individual_id, filled['hkimlik'] AS household_id,
       try_cast(filled[rpad(file_role, 2, 'b') || '010'] AS SMALLINT) AS survey_year,
       try_cast(filled['fk070'] AS TINYINT) AS age, try_cast(filled['fk090'] AS TINYINT) AS sex,
       try_cast(filled['fk060'] AS DOUBLE) AS weight,
       try_cast(filled['fk060_2'] AS DOUBLE) AS panel_weight_2y,
       try_cast(filled['fg010'] AS DOUBLE) AS wage,
       try_cast(filled['hb020'] AS TINYINT) AS urban_rural,
       try_cast(filled['hg110'] AS DOUBLE) AS hh_income, filled['hk900'] AS remark,
       CASE WHEN filled['fk060_4'] IS NOT NULL THEN 4 WHEN filled['fk060_3'] IS NOT NULL THEN 3
            WHEN filled['fk060_2'] IS NOT NULL THEN 2 END::TINYINT AS row_length
FROM checked_lines WHERE reason IS NULL
