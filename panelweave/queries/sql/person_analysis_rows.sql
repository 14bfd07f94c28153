-- uses: panel
SELECT wave, individual_id, household_id, survey_year, max_panel_length, is_duplicate,
       CASE WHEN wave <> '06070809' THEN panel.age END AS age,
       CASE WHEN wave = '06070809' THEN panel.age END AS age_band, sex, wage, hh_income
FROM panel WHERE individual_id IS NOT NULL
