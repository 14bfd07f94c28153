-- uses: current_roster, current_answers
SELECT wave, a.fi010 AS from_activity, b.fi010 AS to_activity, count(*) AS n_people,
       sum(fk060_2) AS total_weight,
       sum(fk060_2) / sum(sum(fk060_2)) OVER (PARTITION BY wave, a.fi010) AS probability
FROM current_roster r
JOIN current_answers a USING (wave, individual_id)
JOIN current_answers b USING (wave, individual_id)
WHERE r.year_of_wave = 4 AND fk060_2 > 0 AND a.year_of_wave = 3 AND b.year_of_wave = 4
  AND a.fi010 IS NOT NULL AND b.fi010 IS NOT NULL
GROUP BY wave, a.fi010, b.fi010
