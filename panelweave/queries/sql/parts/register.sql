SELECT * RENAME (hkimlik AS household_id, hk010 AS survey_year)
FROM (
    SELECT record_id, wave, sent_at,
           CASE WHEN COLUMNS('kimlik|hk900') NOT IN $missing THEN COLUMNS('kimlik|hk900') END,
           try_cast(regexp_extract(hk010, $whole) AS SMALLINT) AS hk010,
           try_cast(regexp_extract(COLUMNS('altorn|hk1'), $whole) AS TINYINT)
    FROM household_register
)
