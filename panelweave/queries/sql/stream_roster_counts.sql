-- uses: roster
SELECT wave, survey_year, count(DISTINCT record_id) AS n_records,
       count(DISTINCT individual_id) AS n_people, year_of_wave BETWEEN 1 AND 4 AS in_range
FROM roster WHERE survey_year IS NOT NULL GROUP BY ALL
