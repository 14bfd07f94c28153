-- uses: current_roster, current_homes
SELECT wave, individual_id, survey_year, household_id,
       CASE WHEN household_id IS NOT NULL
            THEN sum(fk250::DOUBLE) OVER (PARTITION BY wave, household_id, survey_year) END AS needs,
       CASE WHEN needs > 0 THEN hg110 / needs END AS income, fk060 AS weight
FROM current_roster LEFT JOIN current_homes USING (wave, household_id, survey_year)
