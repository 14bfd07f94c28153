-- uses: roster, register
SELECT DISTINCT r.record_id AS roster_record_id, k.record_id AS register_record_id, r.wave,
       r.individual_id, r.household_id, r.survey_year, hk110 AS household_state
FROM roster r
LEFT JOIN register k ON k.wave = r.wave AND k.household_id IS NOT DISTINCT FROM r.household_id
    AND k.survey_year IS NOT DISTINCT FROM r.survey_year
    AND k.sent_at BETWEEN r.sent_at - INTERVAL 168 HOURS AND r.sent_at + INTERVAL 168 HOURS
