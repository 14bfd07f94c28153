-- uses: panel
SELECT wave, individual_id, household_id, survey_year, max_panel_length, age, sex, urban_rural,
       hh_income
FROM panel QUALIFY survey_year = max(survey_year) OVER (PARTITION BY wave)
