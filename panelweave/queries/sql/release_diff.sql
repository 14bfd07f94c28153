-- uses: panel
WITH r AS (SELECT * FROM roster JOIN wave_catalog USING (wave) WHERE sent_at <= released_at),
a AS (SELECT * FROM answers JOIN wave_catalog USING (wave) WHERE sent_at <= released_at),
h AS (SELECT * FROM homes JOIN wave_catalog USING (wave) WHERE sent_at <= released_at),
k AS (SELECT * FROM register JOIN wave_catalog USING (wave) WHERE sent_at <= released_at),
joined AS (
    SELECT k.wave, r.individual_id, k.household_id, k.survey_year, row_length,
           count(*) OVER (PARTITION BY k.wave, r.individual_id, k.survey_year) AS copies,
           fk070, fk090, fk060_2, fk060_3, fk060_4, fg010, hb020, hg110, hk110
    FROM r
    LEFT JOIN a ON a.wave = r.wave AND a.individual_id IS NOT DISTINCT FROM r.individual_id
        AND a.household_id IS NOT DISTINCT FROM r.household_id
        AND a.survey_year IS NOT DISTINCT FROM r.survey_year
    LEFT JOIN h ON h.wave = r.wave AND h.household_id IS NOT DISTINCT FROM r.household_id
        AND h.survey_year IS NOT DISTINCT FROM r.survey_year
    RIGHT JOIN k ON k.wave = r.wave AND k.household_id IS NOT DISTINCT FROM r.household_id
        AND k.survey_year IS NOT DISTINCT FROM r.survey_year
), previous AS (
    SELECT * REPLACE (
        CASE WHEN individual_id IS NOT NULL
             THEN max(row_length) OVER (PARTITION BY wave, individual_id) END AS row_length,
        max(copies) OVER (PARTITION BY individual_id) > 1 AS copies)
    FROM joined
), versions AS (
    SELECT *, concat(max_panel_length, '|', is_duplicate, '|', age, '|', sex, '|', panel_weight_2y,
                     '|', panel_weight_3y, '|', panel_weight_4y, '|', wage, '|', urban_rural, '|',
                     hh_income, '|', household_state) AS content
    FROM (SELECT *, true AS is_new FROM panel UNION ALL SELECT *, false FROM previous)
)
SELECT wave, individual_id, household_id, survey_year,
       CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'changed'
            ELSE 'removed' END AS change,
       count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_new) AS n_after
FROM versions GROUP BY wave, individual_id, household_id, survey_year
HAVING list_sort(list(content) FILTER (is_new))
       IS DISTINCT FROM list_sort(list(content) FILTER (NOT is_new))
