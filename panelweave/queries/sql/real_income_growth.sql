-- uses: income_deciles, price_levels
WITH restated AS (
    SELECT wave, survey_year, decile,
           cut_point * (SELECT arg_max(price_level, price_year) FROM price_levels) / price_level AS income
    FROM income_deciles LEFT JOIN price_levels ON price_year = survey_year)
SELECT wave, decile, (SELECT max(price_year) FROM price_levels) AS base_year,
       early.income AS first_income, late.income AS last_income,
       if(early.income > 0, 100 * (late.income - early.income) / early.income, NULL) AS pct_growth
FROM restated AS early JOIN restated AS late USING (wave, decile)
WHERE early.survey_year = 2000 + left(wave, 2)::INTEGER AND late.survey_year = 2000 + right(wave, 2)::INTEGER
