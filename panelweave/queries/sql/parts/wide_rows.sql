-- uses: roster, answers, homes, register
SELECT k.wave, r.individual_id, k.household_id, k.survey_year, r.row_length,
       r.altorn AS altorn_x, k.altorn AS altorn_y, COLUMNS('^[fh][a-z][0-9]')
FROM roster r
LEFT JOIN answers a ON a.wave = r.wave AND a.individual_id IS NOT DISTINCT FROM r.individual_id
    AND a.household_id IS NOT DISTINCT FROM r.household_id
    AND a.survey_year IS NOT DISTINCT FROM r.survey_year
LEFT JOIN homes h ON h.wave = r.wave AND h.household_id IS NOT DISTINCT FROM r.household_id
    AND h.survey_year IS NOT DISTINCT FROM r.survey_year
RIGHT JOIN register k ON k.wave = r.wave AND k.household_id IS NOT DISTINCT FROM r.household_id
    AND k.survey_year IS NOT DISTINCT FROM r.survey_year
