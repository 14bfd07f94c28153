-- uses: roster
WITH members AS (
    SELECT *, coalesce(fk110 IN (5, 6), false) AS gone FROM roster
    WHERE individual_id IS NOT NULL AND household_id IS NOT NULL AND survey_year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY wave, household_id, survey_year, individual_id ORDER BY record_id DESC) = 1
), counts AS (
    SELECT wave, household_id, survey_year, count(*) FILTER (NOT gone) AS n_members,
           count(*) FILTER (gone) AS n_left, count(*) FILTER (fk110 IN (2, 3, 4)) AS n_joined,
           if(wave = '06070809', NULL, count(*) FILTER (NOT gone AND fk070 < 15)) AS n_children,
           if(wave = '06070809', NULL, count(*) FILTER (NOT gone AND fk070 >= 65)) AS n_elderly
    FROM members GROUP BY wave, household_id, survey_year
)
SELECT b.*, b.n_members - a.n_members AS size_change
FROM counts b
LEFT JOIN counts a ON a.wave = b.wave AND a.household_id = b.household_id
    AND a.survey_year = b.survey_year::INTEGER - 1
