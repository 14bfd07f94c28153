-- uses: roster
SELECT individual_id, ltrim(replace(individual_id, ' ', ''), '0') AS canonical_id,
       count(*) OVER (PARTITION BY canonical_id)::INTEGER AS n_spellings, count(*) AS n_rows,
       min(wave) AS first_wave, max(wave) AS last_wave
FROM roster WHERE individual_id IS NOT NULL GROUP BY individual_id QUALIFY n_spellings > 1
