-- uses: panel
SELECT wave, 2000 + wave[:2]::INTEGER AS first_year, 2000 + wave[7:]::INTEGER AS last_year,
       count(*) AS n_outside
FROM panel WHERE survey_year NOT BETWEEN first_year AND last_year GROUP BY wave
