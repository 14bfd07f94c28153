-- uses: equivalised_income
SELECT *, sum(weight::DECIMAL(30, 10)) OVER (population ORDER BY income) AS weight_up_to_here,
       sum(weight::DECIMAL(30, 10)) OVER population AS total_weight
FROM equivalised_income WHERE income IS NOT NULL AND weight > 0
WINDOW population AS (PARTITION BY wave, survey_year)
