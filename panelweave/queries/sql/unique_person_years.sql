-- uses: current_roster, current_answers, current_homes
SELECT r.individual_id, r.survey_year, r.wave, count(*) OVER person_year::INTEGER AS n_waves,
       r.household_id, fk090 AS sex, years_of_age AS age, fg010 AS wage, hg110 AS hh_income
FROM current_roster r
LEFT JOIN current_answers USING (wave, individual_id, survey_year)
LEFT JOIN current_homes h
    ON h.wave = r.wave AND h.household_id = r.household_id AND h.survey_year = r.survey_year
WINDOW person_year AS (PARTITION BY r.individual_id, r.survey_year)
QUALIFY r.wave = max(r.wave) OVER person_year
