-- uses: roster, answers, homes, register
SELECT r.wave, r.individual_id, r.household_id, r.survey_year, k.wave IS NOT NULL AS registered,
       CASE WHEN r.individual_id IS NOT NULL
            THEN max(row_length) OVER (PARTITION BY r.wave, r.individual_id) END AS max_panel_length,
       fg010 AS wage, hg110 AS hh_income, r.altorn AS altorn_x, k.altorn AS altorn_y
FROM roster r
LEFT JOIN answers a ON a.wave = r.wave AND a.individual_id IS NOT DISTINCT FROM r.individual_id
    AND a.household_id IS NOT DISTINCT FROM r.household_id
    AND a.survey_year IS NOT DISTINCT FROM r.survey_year
LEFT JOIN homes h ON h.wave = r.wave AND h.household_id IS NOT DISTINCT FROM r.household_id
    AND h.survey_year IS NOT DISTINCT FROM r.survey_year
LEFT JOIN register k ON k.wave = r.wave AND k.household_id IS NOT DISTINCT FROM r.household_id
    AND k.survey_year IS NOT DISTINCT FROM r.survey_year
