-- uses: wide_rows
SELECT wave, individual_id, household_id, survey_year,
       CASE WHEN individual_id IS NOT NULL
            THEN max(row_length) OVER (PARTITION BY wave, individual_id) END AS max_panel_length,
       max(copies) OVER (PARTITION BY individual_id) > 1 AS is_duplicate,
       fk070 AS age, fk090 AS sex,
       fk060_2 AS panel_weight_2y, fk060_3 AS panel_weight_3y, fk060_4 AS panel_weight_4y,
       fg010 AS wage, hb020 AS urban_rural, hg110 AS hh_income, hk110 AS household_state
FROM (SELECT *, count(*) OVER (PARTITION BY wave, individual_id, survey_year) AS copies
      FROM wide_rows)
