-- uses: duplicate_keys
SELECT * EXCLUDE (is_duplicate),
       count(*) OVER (PARTITION BY wave, individual_id, survey_year) > 1 AS key_repeats
FROM panel
WHERE individual_id IN (
    SELECT individual_id FROM duplicate_keys WHERE individual_id IS NOT NULL
    GROUP BY individual_id ORDER BY md5('42:' || individual_id), individual_id LIMIT 30)
