-- uses: equivalised_income
SELECT wave, individual_id, e.survey_year, e.survey_year::INTEGER - r.survey_year + 4 AS year_of_wave,
       income, fk060_4 AS weight
FROM equivalised_income e JOIN current_roster r USING (wave, individual_id)
WHERE r.year_of_wave = 4 AND fk060_4 > 0 AND income IS NOT NULL
