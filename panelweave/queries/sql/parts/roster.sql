SELECT * RENAME (fkimlik AS individual_id, hkimlik AS household_id, fk010 AS survey_year),
       CASE WHEN fk060_4 IS NOT NULL THEN 4 WHEN fk060_3 IS NOT NULL THEN 3
            WHEN fk060_2 IS NOT NULL THEN 2 END::TINYINT AS row_length,
       CASE WHEN wave <> '06070809' THEN fk070 END AS years_of_age,
       fk010 - 1999 - wave[:2]::INTEGER AS year_of_wave
FROM (
    SELECT record_id, wave, sent_at,
           CASE WHEN COLUMNS('kimlik|fk2[2-4]') NOT IN $missing THEN COLUMNS('kimlik|fk2[2-4]') END,
           try_cast(regexp_extract(COLUMNS('fk0[18]0'), $whole) AS SMALLINT),
           try_cast(regexp_extract(COLUMNS('altorn|fk0[79]|fk1'), $whole) AS TINYINT),
           CASE WHEN isfinite(try_cast(regexp_extract(COLUMNS('fk060'), $decimal) AS DOUBLE))
                THEN try_cast(COLUMNS('fk060') AS DOUBLE) END,
           CASE WHEN isfinite(try_cast(regexp_extract(fk250, $decimal) AS FLOAT))
                THEN try_cast(fk250 AS FLOAT) END AS fk250
    FROM person_roster
)
