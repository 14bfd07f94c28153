SELECT * RENAME (fkimlik AS individual_id, hkimlik AS household_id, fb010 AS survey_year),
       fb010 - 1999 - wave[:2]::INTEGER AS year_of_wave
FROM (
    SELECT record_id, wave, sent_at,
           CASE WHEN COLUMNS('kimlik') NOT IN $missing THEN COLUMNS('kimlik') END,
           try_cast(regexp_extract(fb010, $whole) AS SMALLINT) AS fb010,
           try_cast(regexp_extract(COLUMNS('^(fb100|fe|fi|fs)'), $whole) AS TINYINT),
           CASE WHEN isfinite(try_cast(regexp_extract(COLUMNS('^fg'), $decimal) AS DOUBLE))
                THEN try_cast(COLUMNS('^fg') AS DOUBLE) END
    FROM person_survey
)
