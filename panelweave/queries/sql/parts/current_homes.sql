-- uses: homes
SELECT * FROM homes WHERE household_id IS NOT NULL AND survey_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY wave, household_id, survey_year ORDER BY record_id DESC) = 1
