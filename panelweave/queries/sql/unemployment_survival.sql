-- uses: activity_spells
WITH spells AS (SELECT * FROM activity_spells WHERE activity = 4 AND start_seen)
SELECT *, product(1 - n_exits / n_at_risk) OVER (PARTITION BY wave ORDER BY n_months) AS survival
FROM (SELECT wave, n_months,
             (SELECT count(*) FROM spells o WHERE o.wave = s.wave AND o.n_months >= s.n_months)
             AS n_at_risk,
             count(*) FILTER (end_seen) AS n_exits, count(*) FILTER (NOT end_seen) AS n_censored
      FROM spells s GROUP BY wave, n_months)
