-- uses: roster
WITH people AS (
    SELECT wave, list(DISTINCT survey_year) AS years, min(survey_year)::INTEGER AS entry_year
    FROM roster WHERE individual_id IS NOT NULL AND year_of_wave BETWEEN 1 AND 4
    GROUP BY wave, individual_id
)
SELECT wave, entry_year, year::INTEGER AS survey_year, count(*) AS n_entered,
       count(*) FILTER (list_contains(years, year)) AS n_present,
       count(*) FILTER (list_has_all(years, generate_series(entry_year, year))) AS n_unbroken,
       100 * n_present / n_entered AS pct_retained
FROM (SELECT *, unnest(generate_series(entry_year, 2000 + wave[7:]::INTEGER)) AS year FROM people)
GROUP BY wave, entry_year, year
