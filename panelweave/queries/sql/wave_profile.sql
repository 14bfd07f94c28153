-- uses: latest_snapshot
SELECT wave, row_number() OVER (ORDER BY wave)::INTEGER AS wave_pos,
       max(survey_year) AS snapshot_year, count(survey_year) AS n,
       avg((sex = 2)::DOUBLE) * 100 AS pct_female,
       avg(age::DOUBLE) FILTER (wave <> '06070809') AS mean_age,
       avg((urban_rural = 1)::DOUBLE) * 100 AS pct_urban
FROM (SELECT DISTINCT wave FROM panel) LEFT JOIN latest_snapshot USING (wave)
GROUP BY wave
