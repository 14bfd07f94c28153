-- uses: roster
SELECT wave, sent_at::DATE AS sent_date, count(*) AS n_records,
       count(*) FILTER (individual_id IS NULL OR household_id IS NULL OR survey_year IS NULL)
       AS n_null_key,
       count(*) FILTER (year_of_wave NOT BETWEEN 1 AND 4) AS n_out_of_range,
       count(*) FILTER (sent_at > released_at) AS n_after_release
FROM (SELECT DISTINCT * FROM roster) LEFT JOIN wave_catalog USING (wave) GROUP BY wave, sent_date
