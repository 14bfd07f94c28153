-- uses: ranked_incomes
SELECT wave, survey_year, decile,
       min(income) FILTER (10 * weight_up_to_here >= decile * total_weight) AS cut_point,
       count(*) AS n_people
FROM (SELECT *, unnest(range(1, 10))::INTEGER AS decile FROM ranked_incomes)
GROUP BY wave, survey_year, decile
