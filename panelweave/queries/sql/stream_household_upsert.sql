-- uses: homes
SELECT wave, household_id, survey_year, record_id, hb020 AS urban_rural, hh020 AS tenure,
       hg110 AS hh_income
FROM homes WHERE household_id IS NOT NULL AND survey_year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY wave, household_id, survey_year ORDER BY sent_at DESC, record_id DESC) = 1
