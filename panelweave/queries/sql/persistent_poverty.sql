-- uses: four_year_incomes, poverty_rates
SELECT wave, count(*) AS n_people,
       100 * sum(if(list_sum(poor) > 0, weight, 0)) / sum(weight) AS pct_ever_poor,
       100 * sum(if(poor[4] = 1 AND list_sum(poor[:3]) >= 2, weight, 0)) / sum(weight) pct_persistent,
       100 * sum(if(list_sum(poor) = 4, weight, 0)) / sum(weight) AS pct_always_poor
FROM (SELECT wave, weight, list(if(income < poverty_line, 1, 0) ORDER BY survey_year) AS poor
      FROM four_year_incomes LEFT JOIN poverty_rates USING (wave, survey_year)
      WHERE year_of_wave BETWEEN 1 AND 4 GROUP BY wave, individual_id, weight HAVING count(*) = 4)
GROUP BY wave
