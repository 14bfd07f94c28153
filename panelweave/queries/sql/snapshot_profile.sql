-- uses: latest_snapshot
SELECT wave, max_panel_length, count(*) AS n, avg((sex = 2)::DOUBLE) * 100 AS pct_female,
       avg(age) FILTER (wave <> '06070809') AS mean_age,
       avg((urban_rural = 1)::DOUBLE) * 100 AS pct_urban, median(hh_income) AS median_hh_income
FROM latest_snapshot WHERE max_panel_length IS NOT NULL GROUP BY wave, max_panel_length
