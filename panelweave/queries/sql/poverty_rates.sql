-- uses: income_deciles
SELECT wave, survey_year, count(*) AS n_people, poverty_line,
       100 * sum(if(income < poverty_line, weight, 0)) / sum(weight) AS pct_poor,
       sum(weight * (poverty_line - income)) FILTER (income < poverty_line)
           / sum(weight) FILTER (income < poverty_line) AS mean_gap
FROM ranked_incomes
JOIN (SELECT wave, survey_year, 0.6 * cut_point AS poverty_line FROM income_deciles WHERE decile = 5)
    USING (wave, survey_year)
GROUP BY wave, survey_year, poverty_line
