-- uses: accepted_lines
SELECT wave, file_role, individual_id, household_id, survey_year, age, panel_weight_2y, wage,
       urban_rural, hh_income, remark, n_filled
FROM accepted_lines
