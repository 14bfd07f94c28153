-- uses: panel
SELECT wave, count(*) AS n_rows,
       (sum(('0x' || sha256(concat(individual_id, '|', household_id, '|', survey_year, '|',
            max_panel_length, '|', is_duplicate, '|', age, '|', sex, '|', urban_rural, '|',
            household_state))[:15])::BIGINT) % (1::HUGEINT << 60))::BIGINT AS fingerprint
FROM panel GROUP BY wave
