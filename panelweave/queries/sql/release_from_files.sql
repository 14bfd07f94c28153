-- uses: accepted_lines
WITH joined AS (
    SELECT k.wave, r.individual_id, k.household_id, k.survey_year, r.row_length,
           count(*) OVER (PARTITION BY k.wave, r.individual_id, k.survey_year) AS copies,
           r.age, r.sex, a.wage, h.urban_rural, h.hh_income, k.remark
    FROM (FROM accepted_lines WHERE file_role = 'fk') r
    LEFT JOIN (FROM accepted_lines WHERE file_role = 'f') a
        ON a.wave = r.wave AND a.individual_id IS NOT DISTINCT FROM r.individual_id
        AND a.household_id IS NOT DISTINCT FROM r.household_id
        AND a.survey_year IS NOT DISTINCT FROM r.survey_year
    LEFT JOIN (FROM accepted_lines WHERE file_role = 'h') h
        ON h.wave = r.wave AND h.household_id IS NOT DISTINCT FROM r.household_id
        AND h.survey_year IS NOT DISTINCT FROM r.survey_year
    RIGHT JOIN (FROM accepted_lines WHERE file_role = 'hk') k
        ON k.wave = r.wave AND k.household_id IS NOT DISTINCT FROM r.household_id
        AND k.survey_year IS NOT DISTINCT FROM r.survey_year
)
SELECT wave, individual_id, household_id, survey_year,
       CASE WHEN individual_id IS NOT NULL
            THEN max(row_length) OVER (PARTITION BY wave, individual_id) END AS max_panel_length,
       max(copies) OVER (PARTITION BY individual_id) > 1 AS is_duplicate,
       age, sex, wage, urban_rural, hh_income, remark
FROM joined
