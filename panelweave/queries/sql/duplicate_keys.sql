-- uses: panel
SELECT wave, max_panel_length, survey_year, individual_id, count(*) AS n_rows,
       count(DISTINCT household_id) AS n_households,
       CASE WHEN individual_id IS NULL THEN 'no_person'
            WHEN n_households > 1 THEN 'several_households' ELSE 'repeated_record' END AS cause
FROM panel GROUP BY wave, max_panel_length, survey_year, individual_id HAVING count(*) > 1
