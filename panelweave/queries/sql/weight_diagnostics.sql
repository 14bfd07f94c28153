-- uses: current_roster
SELECT wave, panel_length, count(*) FILTER (given = 0) AS n_zero, count(w) AS n_positive,
       sum(w) AS total_weight, median(w) AS median_weight, max(w) AS max_weight,
       count(w) * sum(w * w) / pow(sum(w), 2) AS design_effect,
       sum(w) / lag(sum(w)) OVER (PARTITION BY panel_length ORDER BY wave) AS total_ratio
FROM (SELECT *, CASE WHEN given > 0 THEN given END AS w
      FROM (SELECT wave, unnest([2, 3, 4]) AS panel_length,
                   unnest([fk060_2, fk060_3, fk060_4]) AS given
            FROM current_roster))
GROUP BY wave, panel_length
