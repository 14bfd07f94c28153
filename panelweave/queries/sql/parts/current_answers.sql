-- uses: answers
SELECT * FROM answers WHERE individual_id IS NOT NULL AND survey_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY wave, individual_id, survey_year ORDER BY record_id DESC) = 1
