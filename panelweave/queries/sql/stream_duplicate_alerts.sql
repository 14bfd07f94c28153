-- uses: roster
SELECT wave, individual_id, survey_year, count(DISTINCT household_id)::INTEGER AS n_households,
       min(household_id) AS lowest_household, max(household_id) AS highest_household,
       count(DISTINCT record_id) AS n_records
FROM roster WHERE individual_id IS NOT NULL AND household_id IS NOT NULL AND survey_year IS NOT NULL
GROUP BY wave, individual_id, survey_year HAVING n_households > 1
