SELECT * RENAME (hkimlik AS household_id, hb010 AS survey_year),
       hb010 - 1999 - wave[:2]::INTEGER AS year_of_wave
FROM (
    SELECT record_id, wave, sent_at,
           CASE WHEN hkimlik NOT IN $missing THEN hkimlik END AS hkimlik,
           try_cast(regexp_extract(COLUMNS('hb010|hh070'), $whole) AS SMALLINT),
           try_cast(regexp_extract(COLUMNS('^(hb0[25]|he|hh0[126]|hh[12])'), $whole) AS TINYINT),
           CASE WHEN isfinite(try_cast(regexp_extract(COLUMNS('^hg|hh040'), $decimal) AS DOUBLE))
                THEN try_cast(COLUMNS('^hg|hh040') AS DOUBLE) END
    FROM household_survey
)
